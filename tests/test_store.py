"""Loading into the store and analysing from it gives the results of the landed tables."""

import os

import pytest
from pyspark.sql import functions as F

from builders import header, sitting_row, tables
from examlens.model import ExamTables
from examlens.operators import grading, scores
from examlens.plans import ingest
from examlens.sources import store


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_round_trip_and_reload(spark, data_root, tmp_path):
    landed = ExamTables.from_dir(spark, os.path.join(data_root, "sf0.001"))
    root = str(tmp_path / "store")
    first = sorted(ingest.ingest_exports(landed, root).collect())
    again = sorted(ingest.ingest_exports(landed, root).collect())
    assert first == again and len(first) > 0
    stored = ExamTables.from_store(spark, root, landed.cutoffs_raw)
    assert same(scores.question_scores(stored), scores.question_scores(landed))
    assert same(grading.student_grades(stored), grading.student_grades(landed))
    assert same(scores.unit_scores(stored), scores.unit_scores(landed))


def test_a_reload_leaves_nothing_of_the_earlier_version(spark, tmp_path):
    head, root = header(["q1"]), str(tmp_path / "reloaded")
    graded = {"q1": {"Naam": "n", "Totaalscore": "1", "Daadwerkelijke markering": "1", "Nagekeken": "Ja"}}

    def exam(export_id, result):
        return export_id, f"{export_id}.csv", head, [(1, sitting_row(head, {"Referentie": "1", "Cijfer": result}, graded))]

    ingest.ingest_exports(tables(spark, [exam(1, "Pass"), exam(2, "Pass")]), root).collect()
    for _ in range(2):
        ingest.ingest_exports(tables(spark, [exam(1, "Ongeldig")]), root).collect()
        assert [r.export_id for r in store.load_table(spark, root, "questions").collect()] == [2]
        assert sorted(r.export_id for r in store.load_table(spark, root, "answers").collect()) == [1, 2]
    loaded = ExamTables.from_store(spark, root)
    assert [r.export_id for r in scores.question_scores(loaded, compat=True).collect()] == [2]
    assert [r.export_id for r in scores.graded_students(loaded).collect()] == [2]
    assert scores.student_unit_scores(loaded).count() == 1


def load(spark, root, rows, keys, **options):
    """Store marks (export_id, mark) and an always empty table of notes."""
    marks = spark.createDataFrame(rows, "export_id long, mark string")
    notes = spark.createDataFrame([], "export_id long, note string")
    store.save_tables({"marks": marks, "notes": notes}, root, spark.createDataFrame([(k,) for k in keys], "export_id long"), **options)


def stored(spark, root):
    return sorted(tuple(r) for r in store.load_table(spark, root, "marks").collect())


def test_loads_replace_their_keys_only(spark, tmp_path):
    root = str(tmp_path / "marks")
    with pytest.raises(FileNotFoundError):
        store.load_table(spark, root, "marks")
    load(spark, root, [(n, "old") for n in range(20)] + [(3, "old"), (None, "nobody's")], [*range(20), None], buckets=4)
    load(spark, root, [(3, "new"), (30, "new")], [3, 4, 30])
    expected = [(n, "old") for n in range(20) if n not in (3, 4)] + [(3, "new"), (30, "new")]
    assert stored(spark, root) == sorted(expected)
    assert store.load_table(spark, root, "notes").count() == 0
    files = store.load_table(spark, root, "marks").select(F.input_file_name()).distinct().collect()
    in_files = [tuple(r) for (path,) in files for r in spark.read.parquet(path).select("export_id", "mark").collect()]
    assert sorted(in_files) == sorted(expected)


def test_a_load_that_stops_halfway_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "stopped")
    load(spark, root, [(1, "old"), (2, "old")], [1, 2])
    marks = spark.createDataFrame([(1, "new")], "export_id long, mark string")
    broken = marks.select("export_id", F.raise_error(F.lit("stopped")).cast("string").alias("note"))
    keys = marks.select("export_id")
    with pytest.raises(Exception, match="stopped"):
        store.save_tables({"marks": marks, "notes": broken}, root, keys)
    assert stored(spark, root) == [(1, "old"), (2, "old")]
    os.makedirs(os.path.join(root, "manifests", "0000000002"))  # as left by a load that stopped while switching
    assert stored(spark, root) == [(1, "old"), (2, "old")]
    load(spark, root, [(1, "new")], [1])
    assert stored(spark, root) == [(1, "new"), (2, "old")]
    with pytest.raises(ValueError, match="marks"):
        store.save_tables({"marks": marks}, root, keys)


def test_new_keys_add_files_until_a_bucket_is_merged(spark, tmp_path):
    root = str(tmp_path / "many")
    for n in range(store.MERGE_AT):
        load(spark, root, [(n, "m")], [n], buckets=1)
        assert len(store.current_loads(spark, root)) == n + 1
    load(spark, root, [(99, "m")], [99])
    assert len(store.current_loads(spark, root)) == 1
    assert stored(spark, root) == [(n, "m") for n in [*range(store.MERGE_AT), 99]]
