"""Streams give the batch result, whatever arrives first and however often they restart.

Exams, marks and uploaded files are made up for the tests.
"""

import datetime as dt

from builders import header, sitting_row, tables
from examlens.operators import scores
from examlens.plans import batch
from examlens.sources.tables import UPLOADS_SCHEMA
from examlens.streaming import scores_stream, uploads_stream
from test_uploads import csv_bytes

HEAD = header(["q1", "q2"])


def sitting(row_no, points, maximum="2"):
    graded = {q: {"Naam": q, "Totaalscore": maximum, "Daadwerkelijke markering": points, "Nagekeken": "Ja"}
              for q in ("q1", "q2")}
    return row_no, sitting_row(HEAD, {"Referentie": str(row_no), "Cijfer": "Pass"}, graded)


def test_scores_follow_late_headers_late_rows_repeats_and_restarts(spark, tmp_path):
    exports, rows, root, checkpoint = (str(tmp_path / name) for name in ("exports", "rows", "root", "checkpoint"))
    whole = tables(spark, [(1, "a.csv", HEAD, [sitting(1, "1"), sitting(2, "2")]),
                           (2, "b.csv", HEAD, [sitting(1, "0"), sitting(2, "2", maximum="4")]),
                           (3, "c.csv", HEAD, [sitting(1, "1")])])

    def arrive(headers, row_filter):
        whole.exports.where(headers).coalesce(1).write.mode("append").parquet(exports)
        whole.export_rows.where(row_filter).coalesce(1).write.mode("append").parquet(rows)

    def run():
        scores_stream.start_scores_stream(spark, exports, rows, root, checkpoint, buckets=2).awaitTermination()
        return sorted(map(tuple, scores_stream.stream_result(spark, root).collect()))

    arrive("export_id IN (2, 3)", "export_id = 1 OR (export_id = 2 AND row_no = 1)")
    assert {row[0] for row in run()} == {2}  # exam 1 waits for its header, exam 3 for its rows
    arrive("export_id = 1", "export_id = 3 OR export_id = 2")
    expected = sorted(map(tuple, scores.question_scores(whole).select(
        "export_id", "question_id", "name", "max_points", "pct", "position").collect()))
    assert len(expected) == 6 and run() == expected
    commits = tmp_path / "checkpoint" / "commits"
    last = max((path for path in commits.iterdir() if path.name.isdigit()), key=lambda path: int(path.name))
    last.unlink()  # as if the stream had stopped before it noted its last batch as done
    (commits / f".{last.name}.crc").unlink()
    assert run() == expected


def test_uploads_load_once_and_unusable_ones_are_quarantined(spark, tmp_path):
    uploads, root, checkpoint = (str(tmp_path / name) for name in ("uploads", "root", "checkpoint"))
    good, when = csv_bytes(HEAD, [sitting(1, "1")[1]]), dt.datetime(2025, 1, 1)
    for upload in [(5, "a.csv", good), (2, "again.csv", good), (3, "broken.csv", b"\xff\xfe")]:
        spark.createDataFrame([(*upload[:2], when, upload[2], None, [], None)], UPLOADS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(uploads)
    uploads_stream.start_upload_stream(spark, uploads, root, checkpoint).awaitTermination()
    found = {r.upload_id: (r.n_uploads, r.valid, r.problem) for r in uploads_stream.stream_result(spark, root).collect()}
    assert found == {2: (2, True, None), 3: (1, False, "encoding")}
    answers = uploads_stream.stream_tables(spark, root)["answers"].collect()
    assert sorted((r.upload_id, r.question_id) for r in answers) == [(2, "q1"), (2, "q2")]
    quarantined = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.upload_id, r.file_name, r.problem) for r in quarantined] == [(3, "broken.csv", "encoding")]


def test_catching_up_takes_many_small_files_in_one_batch(spark, tmp_path, monkeypatch):
    when, made = dt.datetime(2025, 1, 1), []
    for n in range(3):
        spark.createDataFrame([(n, f"{n}.csv", when, b"\xff\xfe" + bytes([n]), None, [], None)], UPLOADS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "uploads.parquet"))
    monkeypatch.setattr(batch, "scratch_dir", lambda _, name: made.append(tmp_path / name) or str(made[-1]))
    assert batch.upload_stream_ingest(spark, str(tmp_path)).count() == 3
    assert len([path for path in (made[0] / "checkpoint" / "commits").iterdir() if path.name.isdigit()]) == 1
