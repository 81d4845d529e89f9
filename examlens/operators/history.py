"""Across exams: current versions, re-export changes and course-level figures.

An exam is identified by the path its export came from.  When an exam is
exported again after more grading, the later valid export is the current one
(latest ``received_at``, ties to the larger id); invalid exports never replace
a valid one.  Cross-exam figures use current exports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators import grading, scores
from examlens.operators.exams import with_tables


def exam_versions(t: ExamTables) -> DataFrame:
    """One row per path with a valid export: the current export and the superseded ones."""
    version = F.struct("received_at", "export_id")
    return (t.valid_exports.groupBy("path")
            .agg(F.max_by(F.struct("export_id", "received_at"), version).alias("cur"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.collect_list("export_id")).alias("all_ids"))
            .select("path", F.col("cur.export_id").alias("export_id"),
                    F.col("cur.received_at").alias("received_at"), "n_versions",
                    F.array_remove("all_ids", F.col("cur.export_id")).alias("superseded")))


def current_tables(t: ExamTables) -> ExamTables:
    """The bundle restricted to the current export of every exam."""
    current = exam_versions(t).select("export_id")
    return ExamTables(t.exports.join(current, "export_id", "left_semi"),
                      t.export_rows.join(current, "export_id", "left_semi"),
                      t.cutoffs_raw)


def reexport_changes(t: ExamTables) -> DataFrame:
    """Answers whose grading or points changed between consecutive valid exports of one path.

    A student's answer in an export is the one on the student's last row.
    """
    order = Window.partitionBy("path").orderBy("received_at", "export_id")
    pairs = (t.valid_exports.select("path", F.col("export_id").alias("old_export_id"),
                                    F.lead("export_id").over(order).alias("new_export_id"))
             .filter(F.col("new_export_id").isNotNull()))
    last_rows = t.students.select("export_id", "student_id", F.col("last_row_no").alias("row_no"))
    final = t.answers.join(last_rows, ["export_id", "row_no", "student_id"], "left_semi").select(
        "export_id", "student_id", "question_id", "graded", "points")
    old = final.select(F.col("export_id").alias("old_export_id"), "student_id", "question_id",
                       F.col("graded").alias("old_graded"), F.col("points").alias("old_points"))
    new = final.select(F.col("export_id").alias("new_export_id"), "student_id", "question_id",
                       F.col("graded").alias("new_graded"), F.col("points").alias("new_points"))
    changed = (pairs.join(old, "old_export_id").join(new, ["new_export_id", "student_id", "question_id"])
               .filter(~F.col("old_graded").eqNullSafe(F.col("new_graded"))
                       | ~F.col("old_points").eqNullSafe(F.col("new_points"))))
    return changed.select("path", "old_export_id", "new_export_id", "student_id", "question_id",
                          "old_graded", "new_graded", "old_points", "new_points")


def student_exam_history(t: ExamTables) -> DataFrame:
    """Each student's record across current exams: taken, graded, passed and mean grade."""
    cur = current_tables(t)
    received = exam_versions(t).select("export_id", "received_at")
    taken = (cur.students.select("export_id", "student_id").join(received, "export_id")
             .groupBy("student_id")
             .agg(F.count(F.lit(1)).alias("n_exams"),
                  F.max_by("export_id", F.struct("received_at", "export_id")).alias("last_export_id")))
    grades = (grading.graded_cohort(cur).filter(F.col("grade").isNotNull())
              .groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("n_graded"), F.count_if("passed").alias("n_passed"),
                   F.avg("grade").alias("mean_grade")))
    return taken.join(grades, "student_id", "left").select(
        "student_id", "n_exams",
        F.coalesce("n_graded", F.lit(0)).cast("long").alias("n_graded"),
        F.coalesce("n_passed", F.lit(0)).cast("long").alias("n_passed"),
        "mean_grade", "last_export_id")


def item_reuse_difficulty(t: ExamTables) -> DataFrame:
    """Difficulty of each question id pooled over every current exam that used it."""
    per_q = scores.per_question(current_tables(t))
    return (per_q.groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("n_exams"),
                 F.sum("n_answers").alias("n_graded_answers"),
                 scores.pct(F.sum("points_sum"), F.sum("max_sum")).alias("pct"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .select("question_id", "n_exams", "n_graded_answers", "pct", "names"))


def test_pass_rates(t: ExamTables) -> DataFrame:
    """Pass rate per test name across current exams (test of each exam's primary form)."""
    cur = current_tables(t)
    per_export = grading.graded_cohort(cur).groupBy("export_id").agg(
        F.count("grade").alias("n_students"), F.count_if("passed").alias("n_passed"))
    tests = grading.primary_form(cur).select("export_id", "test")
    return (per_export.join(tests, "export_id")
            .groupBy("test")
            .agg(F.count(F.lit(1)).alias("n_exams"), F.sum("n_students").alias("n_students"),
                 F.sum("n_passed").alias("n_passed"))
            .select("test", "n_exams", "n_students", "n_passed",
                    F.try_divide(F.col("n_passed") * 100.0, F.col("n_students")).alias("pass_pct")))


# Reference SQL (DuckDB) for the queries above, over the landed tables.
_CURRENT = """
, versions AS (
    SELECT export_id, path, received_at,
           row_number() OVER (PARTITION BY path ORDER BY received_at DESC, export_id DESC) AS rn
    FROM valid
),
current_ids AS (SELECT export_id, received_at FROM versions WHERE rn = 1)
"""

REEXPORT_CHANGES_SQL = with_tables(_CURRENT + """
, pairs AS (
    SELECT * FROM (SELECT path, export_id AS old_export_id,
                          lead(export_id) OVER (PARTITION BY path ORDER BY received_at, export_id) AS new_export_id
                   FROM valid) WHERE new_export_id IS NOT NULL
),
final AS (
    SELECT a.export_id, a.student_id, a.question_id, a.graded, a.points
    FROM answers a JOIN students s
      ON s.export_id = a.export_id AND s.student_id = a.student_id AND s.last_row_no = a.row_no
)
SELECT p.path, p.old_export_id, p.new_export_id, n.student_id, n.question_id,
       o.graded AS old_graded, n.graded AS new_graded, o.points AS old_points, n.points AS new_points
FROM pairs p
JOIN final o ON o.export_id = p.old_export_id
JOIN final n ON n.export_id = p.new_export_id AND n.student_id = o.student_id AND n.question_id = o.question_id
WHERE o.graded IS DISTINCT FROM n.graded OR o.points IS DISTINCT FROM n.points
""")

STUDENT_EXAM_HISTORY_SQL = with_tables(_CURRENT + """
, taken AS (
    SELECT s.student_id, count(*) AS n_exams,
           arg_max(s.export_id, c.received_at::VARCHAR || lpad(s.export_id::VARCHAR, 20, '0')) AS last_export_id
    FROM students s JOIN current_ids c ON c.export_id = s.export_id
    GROUP BY s.student_id
),
graded_history AS (
    SELECT g.student_id, count(g.grade) AS n_graded,
           count(*) FILTER (WHERE round(g.grade, 9) >= 5.5) AS n_passed, avg(g.grade) AS mean_grade
    FROM student_grades g JOIN current_ids c ON c.export_id = g.export_id
    WHERE g.grade IS NOT NULL
    GROUP BY g.student_id
)
SELECT t.student_id, t.n_exams, coalesce(h.n_graded, 0) AS n_graded, coalesce(h.n_passed, 0) AS n_passed,
       h.mean_grade, t.last_export_id
FROM taken t LEFT JOIN graded_history h ON h.student_id = t.student_id
""")

TEST_PASS_RATES_SQL = with_tables(_CURRENT + """
, tests AS (
    SELECT export_id, arg_min(test, last_row_no) AS test FROM forms GROUP BY export_id
)
SELECT t.test, count(DISTINCT g.export_id) AS n_exams, count(g.grade) AS n_students,
       count(*) FILTER (WHERE round(g.grade, 9) >= 5.5) AS n_passed,
       100.0 * count(*) FILTER (WHERE round(g.grade, 9) >= 5.5) / nullif(count(g.grade), 0) AS pass_pct
FROM student_grades g JOIN current_ids c ON c.export_id = g.export_id JOIN tests t ON t.export_id = g.export_id
GROUP BY t.test
""")
