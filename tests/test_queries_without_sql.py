"""Queries without reference SQL, checked against brute-force Python over the same data."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators import choices, exams, grading, history, monitoring
from examlens.plans import batch


@pytest.fixture(scope="module")
def landed(spark, data_root):
    return ExamTables.from_dir(spark, os.path.join(data_root, "sf0.01"))


def test_grade_quartiles_are_grades_of_the_right_rank(landed):
    grades = defaultdict(list)
    for r in grading.graded_cohort(landed).filter(F.col("grade").isNotNull()).collect():
        grades[r["export_id"]].append(r["grade"])
    rows = grading.grade_quantiles_approx(landed).collect()
    assert {r["export_id"] for r in rows} == set(grades)
    for r in rows:
        values = sorted(grades[r["export_id"]])
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["median"] <= r["q75"]
        for p, v in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * n)
            assert any(abs(rank - p * n) <= slack for rank in ranks), (r["export_id"], p, v)


def test_distinct_students_within_three_percent(landed):
    exact = exams.exam_students(landed).select("student_id").distinct().count()
    row = monitoring.distinct_students_approx(landed).collect()[0]
    assert abs(row["n_students"] - exact) <= 0.03 * exact
    assert row["n_exports"] == landed.valid_exports.count()


def test_repeated_students_brute_force(landed):
    seen = defaultdict(lambda: (set(), set()))
    for r in landed.sittings.select("export_id", "student_id", "row_no", "student_raw").collect():
        rows, raws = seen[(r["export_id"], r["student_id"])]
        rows.add(r["row_no"])
        raws.add(r["student_raw"])
    want = {k: (sorted(v[0]), sorted(v[1])) for k, v in seen.items() if len(v[0]) > 1}
    got = {(r["export_id"], r["student_id"]): (r["row_nos"], r["raw_ids"])
           for r in monitoring.repeated_students(landed).collect()}
    assert got == want


def test_refresh_picks_latest_valid_version(landed):
    by_path = defaultdict(list)
    for r in landed.valid_exports.collect():
        by_path[r["path"]].append((r["received_at"], r["export_id"]))
    got = {r["path"]: (r["export_id"], r["n_versions"], r["superseded"])
           for r in history.exam_versions(landed).collect()}
    want = {}
    for path, versions in by_path.items():
        current = max(versions)[1]
        want[path] = (current, len(versions), sorted(e for _, e in versions if e != current))
    assert got == want


def test_item_reuse_brute_force(landed):
    current = {r["export_id"] for r in history.exam_versions(landed).collect()}
    acc = defaultdict(lambda: [set(), 0, 0.0, 0.0, False, set()])
    for r in exams.graded_answers(landed).collect():
        if r["export_id"] not in current:
            continue
        a = acc[r["question_id"]]
        a[0].add(r["export_id"])
        a[1] += 1
        a[2] += r["points"] or 0.0
        if r["max_points"] is not None:
            a[3] += r["max_points"]
            a[4] = True
        a[5].add(r["name"])
    got = {r["question_id"]: r for r in history.item_reuse_difficulty(landed).collect()}
    assert set(got) == set(acc)
    for q, (ids, n, pts, mx, has_max, names) in acc.items():
        r = got[q]
        assert (r["n_exams"], r["n_graded_answers"], r["names"]) == (len(ids), n, sorted(names))
        want_pct = 100.0 * pts / mx if has_max and mx != 0 else None
        assert (r["pct"] is None and want_pct is None) or r["pct"] == pytest.approx(want_pct)


def test_choice_matrix_agrees_with_distribution(landed):
    dist = defaultdict(dict)
    for r in choices.choice_distribution(landed).collect():
        dist[(r["export_id"], r["question_id"])][r["choice"]] = (r["n_answers"], r["answer_key"])
    for r in choices.choice_matrix(landed).collect():
        d = dist.get((r["export_id"], r["question_id"]), {})
        assert [c["choice"] for c in r["choices"]] == sorted(d)
        keys = set(r["answer_key"].split("| "))
        for c in r["choices"]:
            assert c["n_answers"] == d[c["choice"]][0] and c["is_key"] == (c["choice"] in keys)
        assert r["n_key"] + r["n_distractor"] == sum(v[0] for v in d.values())


def test_upload_stream_equals_batch_load(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    streamed = batch.upload_stream_ingest(spark, data_dir)
    loaded = batch.ingest_uploads(spark, data_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, loaded.collect()))
