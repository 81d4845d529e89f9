"""Uploaded CSV bytes: decoding, quoting and fingerprints.

The file contents are made up for the test, including the undecodable one.
"""

import datetime as dt
import hashlib
from examlens.plans import ingest
from examlens.sources.tables import UPLOADS_SCHEMA
from examlens.sources import uploads as upload_source
from builders import header


def csv_bytes(head, rows, bom=False, newline="\r\n"):
    def cell(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v
    text = newline.join(",".join(cell(v) for v in r) for r in [head] + rows) + newline
    return (b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8")


def test_parse_quotes_bom_and_fingerprints(spark):
    head = header(["q1"], optional=())
    row = [""] * len(head)
    row[0] = "007"
    row[head.index("Reactie [q1]")] = 'line one\nsaid "hi", then'
    row[head.index("Nagekeken [q1]")] = "Ja"
    good = csv_bytes(head, [row], bom=True)
    when = dt.datetime(2025, 1, 1)
    uploads = spark.createDataFrame([
        (1, "a.csv", when, good, "55", ["units"], None),
        (2, "b.csv", when, good, "abc", [], None),
        (3, "c.csv", when, b"\xff\xfe bad", None, [], None),
    ], UPLOADS_SCHEMA)
    prints = {r["upload_id"]: r for r in upload_source.fingerprints(uploads).collect()}
    assert prints[1]["fingerprint"] == prints[2]["fingerprint"] and prints[2]["exam_upload_id"] == 1
    registry, t, texts = ingest.upload_bundle(uploads)
    status = {r["upload_id"]: r for r in ingest.upload_status(registry, t, texts).collect()}
    assert status[1]["valid"] and status[1]["n_uploads"] == 2 and status[1]["n_students"] == 1
    assert status[3]["problem"] == "encoding" and status[3]["n_sittings"] is None
    answer = t.answers.collect()[0]
    assert answer["response"] == 'line one\nsaid "hi", then' and answer["student_id"] == "7"


def test_unusable_uploads_are_quarantined(spark, tmp_path):
    head = header(["q1"], optional=())
    when = dt.datetime(2025, 1, 1)
    files = {1: csv_bytes(head, [["x"] * len(head)]), 2: b"\xff\xfe", 3: csv_bytes(head[1:], [["x"] * (len(head) - 1)]),
             4: csv_bytes([*head, "Cijfer"], [["x"] * (len(head) + 1)])}
    uploads = spark.createDataFrame([(i, f"{i}.csv", when, content, None, [], None) for i, content in files.items()], UPLOADS_SCHEMA)
    assert {r.upload_id for r in ingest.parse_uploads(uploads, str(tmp_path)).collect()} == {1}
    problems = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted((r.upload_id, r.file_name, r.problem, r.column) for r in problems) == [
        (2, "2.csv", "encoding", None), (3, "3.csv", "missing_column", head[0]), (4, "4.csv", "repeated_column", "Cijfer")]


def test_read_export_files_from_storage(spark, tmp_path):
    head = header(["q1", "q2"], optional=("Unit",))
    rows = []
    for sid in ("1", "2"):
        r = [""] * len(head)
        r[head.index("Referentie")] = sid
        r[head.index("Cijfer")] = "Pass"
        for q in ("q1", "q2"):
            r[head.index(f"Naam [{q}]")] = f"name {q}"
            r[head.index(f"Totaalscore [{q}]")] = "2"
            r[head.index(f"Daadwerkelijke markering [{q}]")] = "1,5"
            r[head.index(f"Nagekeken [{q}]")] = "Ja"
        rows.append(r)
    (tmp_path / "a.csv").write_bytes(csv_bytes(head, rows, bom=True))
    (tmp_path / "b.csv").write_bytes(csv_bytes(head, rows[:1], newline="\n"))
    (tmp_path / "c.csv").write_bytes(b"\xff\xfe not text")
    exports, export_rows, texts = upload_source.read_export_files(spark, str(tmp_path))
    from examlens.model import ExamTables
    from examlens.operators import scores
    t = ExamTables(exports, export_rows)
    assert exports.count() == 2 and export_rows.count() == 3
    assert [r["path"].rsplit("/", 1)[-1] for r in texts.where("text IS NULL").collect()] == ["c.csv"]
    assert {round(r["pct"], 1) for r in scores.question_scores(t).collect()} == {75.0}
