"""Quality of exam questions: how well they tell students apart, and regrading without flawed ones.

Both analyses need the points of every question of a student side by side.  These lie in one
sitting row, so they are read there, and no answer is joined to anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions import grading as scale
from examlens.functions.parsing import parse_points
from examlens.model import ExamTables
from examlens.operators import normalise
from examlens.operators.choices import KEY_VS_DISTRACTOR_SQL, key_vs_distractor
from examlens.operators.exams import with_tables


def _last_rows(sittings: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of every graded student's last row."""
    last = F.max_by(F.struct(*columns), "row_no")
    return (sittings.groupBy("export_id", "student_id").agg(last.alias("last"), F.max("has_graded").alias("has_graded"))
            .where("has_graded").select("export_id", "student_id", "last.*"))


def item_analysis(t: ExamTables) -> DataFrame:
    """How well each question separates strong from weak students, and what it adds to reliability.

    Per question of an export with graded students: n_students; mean_pct, the mean score in percent
    of the maximum; rest_corr, the correlation of the score with the student's other points; alpha,
    Cronbach's alpha of the exam; and alpha_without, that of the exam without the question.  A
    figure is NULL where scores do not vary or too few questions are left.

    Variances and correlations are aggregates that merge, so one pass over the students is enough
    and a large exam is summed where its rows lie.
    """
    students = _last_rows(t.sittings, normalise.earned_points().alias("points"))
    total = F.aggregate("points", F.lit(0.0), lambda s, q: s + q["earned"])
    # Rounding removes the noise of adding decimals, so that equal sums are seen as equal.
    each = students.select("export_id", F.round(total, 9).alias("total"), F.inline("points")).withColumn(
        "rest", F.round(F.col("total") - F.col("earned"), 9))

    def varies(name: str) -> Column:
        return (F.min(name) < F.max(name)).alias(f"{name}_varies")

    figures = each.groupBy("export_id", "question_id").agg(
        F.count("*").alias("n_students"), F.avg("earned").alias("mean"), F.covar_pop("earned", "rest").alias("both_var"),
        *(F.var_pop(c).alias(f"{c}_var") for c in ("earned", "rest", "total")), *(varies(c) for c in ("earned", "rest", "total")))
    exam = Window.partitionBy("export_id")  # as many rows as the header has questions
    figures = figures.withColumn("k", F.count("*").over(exam)).withColumn("var_sum", F.sum("earned_var").over(exam))

    def alpha(k: Column, variances: Column, of_total: str) -> Column:
        share = 1 - F.try_divide(variances, F.col(f"{of_total}_var"))
        return F.when((k >= 2) & F.col(f"{of_total}_varies"), F.try_divide(k, k - 1) * share)

    return t.questions.select("export_id", "question_id", "max_points").join(figures, ["export_id", "question_id"]).select(
        "export_id", "question_id", "n_students",
        F.try_divide(F.col("mean") * 100.0, F.col("max_points")).alias("mean_pct"),
        F.when(F.col("earned_varies") & F.col("rest_varies"),
               F.try_divide("both_var", F.sqrt(F.col("earned_var") * F.col("rest_var")))).alias("rest_corr"),
        alpha(F.col("k"), F.col("var_sum"), "total").alias("alpha"),
        alpha(F.col("k") - 1, F.col("var_sum") - F.col("earned_var"), "rest").alias("alpha_without"))


def void_questions(t: ExamTables) -> DataFrame:
    """Questions to void because students picked some distractor more often than any key choice."""
    flawed = key_vs_distractor(t).where("flagged").drop("flagged")
    described = t.questions.select("export_id", "question_id", "name", "answer_key", "max_points")
    return flawed.join(described, ["export_id", "question_id"]).select(
        "export_id", "question_id", "name", "answer_key", "top_key_n", "top_distractor", "top_distractor_n", "max_points")


def regraded_students(t: ExamTables) -> DataFrame:
    """Every graded student of an exam with void questions, with and without those questions.

    The void questions' points leave both the student's total and its maximum; the cutoff stays.
    ``changed`` says whether the student passes now and did not before, or the other way round.
    The exam's void questions and cutoff travel with its layout to the rows, and each row corrects
    its own totals.  Needs the landed rows, as stored tables have no raw cells.
    """
    void = void_questions(t).groupBy("export_id").agg(F.map_from_entries(F.collect_list(
        F.struct("question_id", F.coalesce("max_points", F.lit(0.0))))).alias("void"))
    layout = t.valid_layout.join(void, "export_id").join(t.cutoffs, "export_id")
    rows = normalise.sittings(normalise.rows_with_layout(t.export_rows, layout), keep=["void", "cutoff_pct"])
    lost = F.aggregate(F.filter(normalise.earned_points(), lambda q: F.map_contains_key("void", q["question_id"])),
                       F.lit(0.0), lambda s, q: s + q["earned"])
    lost_max = F.aggregate(F.map_values("void"), F.lit(0.0), lambda s, x: s + x)
    points, max_points = parse_points("points_raw"), parse_points("max_points_raw")
    students = _last_rows(rows, "cutoff_pct", F.size("void").cast("long").alias("n_void"),
                          points.alias("points"), max_points.alias("max_points"),
                          (points - lost).alias("new_points"), (max_points - lost_max).alias("new_max_points"))
    graded = students.withColumn("old_grade", scale.grade(F.col("points"), F.col("max_points"), F.col("cutoff_pct"))).withColumn(
        "new_grade", scale.grade(F.col("new_points"), F.col("new_max_points"), F.col("cutoff_pct")))
    old, new = (scale.passed(scale.settled(F.col(c))) for c in ("old_grade", "new_grade"))
    return graded.select("export_id", "student_id", "n_void", "new_points", "new_max_points", "old_grade", "new_grade",
                         old.alias("old_passed"), new.alias("new_passed"), (~old.eqNullSafe(new)).alias("changed"))


# Reference SQL (DuckDB) for the analyses above, over the landed tables.
ITEM_ANALYSIS_SQL = with_tables("""
, earned AS (
    SELECT s.export_id, s.student_id, a.question_id, CASE WHEN a.graded THEN coalesce(a.points, 0) ELSE 0 END AS x
    FROM graded_students g
    JOIN students s ON s.export_id = g.export_id AND s.student_id = g.student_id
    JOIN answers a ON a.export_id = s.export_id AND a.row_no = s.last_row_no
),
each_one AS (
    SELECT *, round(sum(x) OVER (PARTITION BY export_id, student_id), 9) AS total,
           round(sum(x) OVER (PARTITION BY export_id, student_id) - x, 9) AS rest
    FROM earned
),
figures AS (
    SELECT export_id, question_id, count(*) AS n, avg(x) AS mean, var_pop(x) AS v, var_pop(rest) AS v_rest, var_pop(total) AS v_total,
           min(x) < max(x) AS x_varies, min(rest) < max(rest) AS rest_varies, min(total) < max(total) AS total_varies,
           CASE WHEN min(x) < max(x) AND min(rest) < max(rest) THEN covar_pop(x, rest) / sqrt(var_pop(x) * var_pop(rest)) END AS r
    FROM each_one GROUP BY export_id, question_id
),
sums AS (SELECT export_id, count(*)::DOUBLE AS k, sum(v) AS v_sum FROM figures GROUP BY export_id)
SELECT f.export_id, f.question_id, f.n AS n_students, 100 * f.mean / nullif(q.max_points, 0) AS mean_pct, f.r AS rest_corr,
       CASE WHEN k >= 2 AND total_varies THEN k / (k - 1) * (1 - v_sum / v_total) END AS alpha,
       CASE WHEN k >= 3 AND rest_varies THEN (k - 1) / (k - 2) * (1 - (v_sum - v) / v_rest) END AS alpha_without
FROM figures f JOIN sums USING (export_id)
JOIN questions q ON q.export_id = f.export_id AND q.question_id = f.question_id
""")

VOID_QUESTIONS_SQL = with_tables(f""", choice_results AS ({KEY_VS_DISTRACTOR_SQL})
SELECT r.export_id, r.question_id, q.name, q.answer_key, r.top_key_n, r.top_distractor, r.top_distractor_n, q.max_points
FROM choice_results r JOIN questions q ON q.export_id = r.export_id AND q.question_id = r.question_id WHERE r.flagged
""")

_GRADE = """CASE WHEN {p} IS NULL OR {t} IS NULL THEN NULL WHEN {p} < 0 THEN 1.0 WHEN {p} > {t} THEN 10.0
     WHEN {p} < cutoff_pct / 100.0 * {t} THEN 1.0 + 4.5 * {p} / nullif(cutoff_pct / 100.0 * {t}, 0)
     ELSE 10.0 - 4.5 * ({t} - {p}) / nullif((1.0 - cutoff_pct / 100.0) * {t}, 0) END"""

REGRADED_STUDENTS_SQL = with_tables(f""", void AS ({VOID_QUESTIONS_SQL}),
voids AS (SELECT export_id, count(*) AS n_void, sum(coalesce(max_points, 0)) AS lost_max FROM void GROUP BY export_id),
lost AS (
    SELECT a.export_id, a.row_no, sum(CASE WHEN a.graded THEN coalesce(a.points, 0) ELSE 0 END) AS lost
    FROM answers a JOIN void v ON v.export_id = a.export_id AND v.question_id = a.question_id GROUP BY a.export_id, a.row_no
),
regraded AS (
    SELECT g.export_id, g.student_id, v.n_void, g.points - l.lost AS new_points, g.max_points - v.lost_max AS new_max_points,
           g.grade AS old_grade, g.cutoff_pct
    FROM student_grades g JOIN voids v ON v.export_id = g.export_id
    JOIN students s ON s.export_id = g.export_id AND s.student_id = g.student_id
    JOIN lost l ON l.export_id = s.export_id AND l.row_no = s.last_row_no
),
graded_again AS (SELECT *, {_GRADE.format(p="new_points", t="new_max_points")} AS new_grade FROM regraded)
SELECT export_id, student_id, n_void, new_points, new_max_points, old_grade, new_grade,
       round(old_grade, 9) >= 5.5 AS old_passed, round(new_grade, 9) >= 5.5 AS new_passed,
       (round(old_grade, 9) >= 5.5) IS DISTINCT FROM (round(new_grade, 9) >= 5.5) AS changed
FROM graded_again
""")
