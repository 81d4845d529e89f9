"""Plans stay on native Spark operators: no Python UDFs, no cartesian products."""

import os

import pytest

from examlens.plans import batch

JOBS = ["question_scores", "unit_scores", "choice_distribution", "student_grades", "cutoff_sweep",
        "points_distribution", "exam_dashboard", "distinct_students_approx", "item_reuse_difficulty"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native(spark, data_root, name):
    df = getattr(batch, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_scan_prunes_columns(spark, data_root):
    df = batch.exam_question_columns(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "header:array<string>" in plan and "path:string" not in plan and "cells" not in plan
