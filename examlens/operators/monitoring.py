"""Operational views: grading progress, data quality and audit lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.parsing import is_bad_number
from examlens.model import ExamTables
from examlens.operators import grading
from examlens.operators.exams import with_tables
from examlens.operators.layout import INVALID_RESULT
from examlens.operators.normalise import cell


def exam_dashboard(t: ExamTables) -> DataFrame:
    """One overview row per valid export: sittings, students, questions, grading progress, pass figures."""
    sits = t.sittings.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_sittings"),
        F.count_if(F.col("result") == INVALID_RESULT).alias("n_invalid"))
    studs = t.students.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_students"))
    qs = t.questions.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_questions"))
    ans = t.answers.groupBy("export_id").agg(F.count(F.lit(1)).alias("n_answers"),
                                             F.count_if("graded").alias("n_graded"))
    figures = grading.graded_cohort(t).groupBy("export_id").agg(
        F.try_divide(F.count_if("passed") * 100.0, F.count("grade")).alias("pass_pct"),
        F.avg("grade").alias("mean_grade"))
    out = t.valid_exports.select("export_id")
    for part in (sits, studs, qs, ans, figures):
        out = out.join(part, "export_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "export_id",
        *[F.coalesce(c, zero).alias(c) for c in ("n_sittings", "n_invalid", "n_students", "n_questions",
                                                 "n_answers", "n_graded")],
        F.try_divide(F.col("n_graded").cast("double"), F.col("n_answers")).alias("graded_share"),
        "pass_pct", "mean_grade")


def grading_backlog(t: ExamTables) -> DataFrame:
    """Answered but ungraded responses per question; every sitting counts."""
    counts = t.answers.groupBy("export_id", "question_id").agg(
        F.count_if(F.col("response") != "").alias("n_answered"),
        F.count_if((F.col("response") != "") & ~F.col("graded")).alias("n_ungraded"),
        F.count_if("graded").alias("n_graded"))
    return counts.join(t.questions.select("export_id", "question_id", "item_type"),
                       ["export_id", "question_id"], "left").select(
        "export_id", "question_id", "item_type", "n_answered", "n_ungraded", "n_graded")


def repeated_students(t: ExamTables) -> DataFrame:
    """Students on more than one row of an export, with their row numbers and spellings.

    Only students that repeat carry their row lists, and a student's rows are
    bounded by the sittings one person can take.
    """
    repeats = t.students.filter(F.col("n_rows") > 1).select("export_id", "student_id", "n_rows", "last_row_no")
    rows = t.sittings.select("export_id", "student_id", "row_no", "student_raw").join(
        repeats.select("export_id", "student_id"), ["export_id", "student_id"], "left_semi")
    lists = rows.groupBy("export_id", "student_id").agg(
        F.array_sort(F.collect_set("row_no")).alias("row_nos"),
        F.array_sort(F.collect_set("student_raw")).alias("raw_ids"))
    return repeats.join(lists, ["export_id", "student_id"]).select(
        "export_id", "student_id", "n_rows", "row_nos", "raw_ids", "last_row_no")


def unparsable_cells(t: ExamTables) -> DataFrame:
    """Per export and kind, the non-blank points and maximum cells that do not read as numbers."""
    student_cells = t.sittings.select(
        "export_id", F.explode(F.array(
            F.struct(F.lit("student_points").alias("kind"), F.col("points_raw").alias("value")),
            F.struct(F.lit("student_max").alias("kind"), F.col("max_points_raw").alias("value")),
        )).alias("c"))
    question_cells = t.sittings.select(
        "export_id", F.explode(F.flatten(F.transform("questions", lambda q: F.array(
            F.struct(F.lit("answer_points").alias("kind"), cell(q["p_points"]).alias("value")),
            F.struct(F.lit("question_max").alias("kind"), cell(q["p_max"]).alias("value")),
        )))).alias("c"))
    cells_long = student_cells.unionByName(question_cells).select("export_id", "c.kind", "c.value")
    return (cells_long.filter(is_bad_number(F.col("value")))
            .groupBy("export_id", "kind")
            .agg(F.count(F.lit(1)).alias("n_bad"), F.min("value").alias("example")))


def distinct_students_approx(t: ExamTables, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct students over all valid exports (HyperLogLog++)."""
    students = t.sittings.select(F.lit(None).cast("long").alias("export_id"), "student_id")
    exports = t.valid_exports.select("export_id", F.lit(None).cast("string").alias("student_id"))
    return students.unionByName(exports).agg(
        F.count("export_id").alias("n_exports"),
        F.approx_count_distinct("student_id", rsd).alias("n_students"))


# Reference SQL (DuckDB) for the queries above, over the landed tables.
EXAM_DASHBOARD_SQL = with_tables("""
SELECT v.export_id,
       (SELECT count(*) FROM sittings s WHERE s.export_id = v.export_id) AS n_sittings,
       (SELECT count(*) FROM sittings s WHERE s.export_id = v.export_id AND s.result = 'Ongeldig') AS n_invalid,
       (SELECT count(*) FROM students s WHERE s.export_id = v.export_id) AS n_students,
       (SELECT count(*) FROM questions q WHERE q.export_id = v.export_id) AS n_questions,
       (SELECT count(*) FROM answers a WHERE a.export_id = v.export_id) AS n_answers,
       (SELECT count(*) FROM answers a WHERE a.export_id = v.export_id AND a.graded) AS n_graded,
       (SELECT count(*) FILTER (WHERE a.graded) / nullif(count(*), 0) FROM answers a
        WHERE a.export_id = v.export_id) AS graded_share,
       (SELECT 100.0 * count(*) FILTER (WHERE round(grade, 9) >= 5.5) / nullif(count(grade), 0)
        FROM student_grades g WHERE g.export_id = v.export_id) AS pass_pct,
       (SELECT avg(grade) FROM student_grades g WHERE g.export_id = v.export_id) AS mean_grade
FROM valid v
""")

GRADING_BACKLOG_SQL = with_tables("""
SELECT a.export_id, a.question_id, q.item_type,
       count(*) FILTER (WHERE a.response <> '') AS n_answered,
       count(*) FILTER (WHERE a.response <> '' AND NOT a.graded) AS n_ungraded,
       count(*) FILTER (WHERE a.graded) AS n_graded
FROM answers a LEFT JOIN questions q ON q.export_id = a.export_id AND q.question_id = a.question_id
GROUP BY a.export_id, a.question_id, q.item_type
""")

UNPARSABLE_CELLS_SQL = with_tables("""
SELECT export_id, kind, count(*) AS n_bad, min(value) AS example
FROM (
    SELECT export_id, 'student_points' AS kind, points_raw AS value FROM sittings
    UNION ALL SELECT export_id, 'student_max', max_raw FROM sittings
    UNION ALL SELECT s.export_id, 'answer_points', coalesce(s.cells[q.p_points], '')
              FROM sittings s JOIN qlayout q ON q.export_id = s.export_id
    UNION ALL SELECT s.export_id, 'question_max', coalesce(s.cells[q.p_max], '')
              FROM sittings s JOIN qlayout q ON q.export_id = s.export_id
)
WHERE trim(value) <> '' AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
GROUP BY export_id, kind
""")
