"""Student scores, grades, pass rates and conversion tables.

A student's score is the exported total of the student's last row against
that row's own maximum (not a sum of answers).  Grades need the export's pass
cutoff: no cutoff row, NULL or 0 means none, and values outside (0, 100) are
refused (see ``ExamTables.rejected_cutoffs``).

By default a grade is settled to 9 decimals before the pass test, so a
student exactly on the cutoff passes; ``compat=True`` keeps the raw
floating-point test, where 33 of 60 points at 55% gives 5.499999999999999 and
fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions import grading as scale
from examlens.model import ExamTables
from examlens.operators.exams import with_tables
from examlens.operators.ranking import position_within
from examlens.operators.scores import students_with_graded_answers


def _grades():
    return F.sequence(F.lit(1), F.lit(10))


def primary_form(t: ExamTables) -> DataFrame:
    """The form whose last occurrence comes first: it titles the report and scales the table."""
    return (t.test_forms.groupBy("export_id")
            .agg(F.min_by(F.struct("form", "test", "max_points"), "last_row_no").alias("p"))
            .select("export_id", "p.form", "p.test", "p.max_points"))


def scored_students(t: ExamTables) -> DataFrame:
    """Graded students with their exported total and percentage (unordered)."""
    return students_with_graded_answers(t).select(
        "export_id", "student_id", "first_name", "last_name", "points", "max_points", "form",
        F.try_divide(F.col("points") * 100.0, F.col("max_points")).alias("pct"))


def with_points_position(df: DataFrame) -> DataFrame:
    """Position within the export: highest points first, NULL last, then student id."""
    return position_within(df, ["export_id"], [F.desc_nulls_last("points"), F.col("student_id").asc()])


def student_scores(t: ExamTables) -> DataFrame:
    """Graded students with their exported total and percentage, highest points first."""
    return t.memo("student_scores", lambda: with_points_position(scored_students(t)))


def _graded(scores: DataFrame, cutoffs: DataFrame, compat: bool) -> DataFrame:
    g = scale.grade(F.col("points"), F.col("max_points"), F.col("cutoff_pct"))
    df = scores.join(cutoffs, "export_id", "inner").withColumn("grade", g)
    basis = F.col("grade") if compat else scale.settled(F.col("grade"))
    return (df.withColumn("whole_grade", scale.whole_grade(basis))
            .withColumn("passed", scale.passed(basis)))


def graded_cohort(t: ExamTables, compat: bool = False) -> DataFrame:
    """Grades of every graded student of an export with a cutoff (unordered)."""
    return _graded(scored_students(t), t.cutoffs, compat)


def student_grades(t: ExamTables, compat: bool = False) -> DataFrame:
    """Every graded student of an export with a cutoff, graded on the 1-10 scale, in points order."""
    return with_points_position(graded_cohort(t, compat))


def _pass_figures(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count("grade").alias("n_students"),
                 F.count_if(F.col("passed")).alias("n_passed"),
                 F.avg("grade").alias("mean_grade"))
            .withColumn("pass_pct", F.try_divide(F.col("n_passed") * 100.0, F.col("n_students"))))


def pass_rate(t: ExamTables, grades: DataFrame | None = None) -> DataFrame:
    g = grades if grades is not None else graded_cohort(t)
    return _pass_figures(g, ["export_id"]).select("export_id", "n_students", "n_passed", "pass_pct")


def form_pass_rates(t: ExamTables) -> DataFrame:
    """Pass rate per test form (the form of each student's last row)."""
    return _pass_figures(graded_cohort(t), ["export_id", "form"]).select(
        "export_id", "form", "n_students", "n_passed", "pass_pct", "mean_grade")


def grade_histogram(t: ExamTables) -> DataFrame:
    """Students per whole grade 1-10, zero-filled, per export with graded students."""
    g = graded_cohort(t)
    counts = g.filter(F.col("whole_grade").isNotNull()).groupBy("export_id", F.col("whole_grade").alias("grade")) \
        .agg(F.count(F.lit(1)).alias("n_students"))
    frame = g.select("export_id").distinct().select("export_id", F.explode(_grades()).alias("grade"))
    return (frame.join(counts, ["export_id", "grade"], "left")
            .select("export_id", F.col("grade").cast("int"),
                    F.coalesce("n_students", F.lit(0)).cast("long").alias("n_students")))


def conversion_table(t: ExamTables) -> DataFrame:
    """Points range per whole grade 1-10 on the primary form's maximum."""
    base = primary_form(t).join(t.cutoffs, "export_id", "inner")
    g = F.col("grade").cast("double")
    return (base.select("export_id", "max_points", "cutoff_pct", F.explode(_grades()).alias("grade"))
            .select("export_id", F.col("grade").cast("int"),
                    scale.required_points(g - 0.5, F.col("max_points"), F.col("cutoff_pct")).alias("points_from"),
                    scale.required_points(g + 0.5, F.col("max_points"), F.col("cutoff_pct")).alias("points_to")))


def exam_summary(t: ExamTables) -> DataFrame:
    """Title figures of each export: form, test, maximum and the pass figures given a cutoff."""
    rates = pass_rate(t).select("export_id", "pass_pct")
    return (primary_form(t).join(t.cutoffs, "export_id", "left").join(rates, "export_id", "left")
            .select("export_id", "form", "test", "max_points", "cutoff_pct",
                    (F.col("max_points") * F.col("cutoff_pct") / 100.0).alias("pass_points"),
                    (F.col("cutoff_pct") * 2.0 - 100.0).alias("guess_pct"),
                    F.when(F.col("cutoff_pct").isNotNull(), F.col("pass_pct")).alias("pass_pct")))


def cutoff_sweep(t: ExamTables, cutoffs: range = range(1, 100)) -> DataFrame:
    """Pass rate of every export under each whole cutoff, to help choose one.

    Students are first counted per distinct (points, maximum) so the sweep
    multiplies a small table, not the cohort.
    """
    groups = (scored_students(t).groupBy("export_id", "points", "max_points")
              .agg(F.count(F.lit(1)).alias("n")))
    swept = groups.select("*", F.explode(F.sequence(F.lit(cutoffs.start), F.lit(cutoffs.stop - 1)))
                          .alias("cutoff_pct"))
    g = scale.settled(scale.grade(F.col("points"), F.col("max_points"), F.col("cutoff_pct").cast("double")))
    graded = swept.withColumn("g", g)
    return (graded.groupBy("export_id", "cutoff_pct")
            .agg(F.sum(F.when(F.col("g").isNotNull(), F.col("n")).otherwise(0)).alias("n_students"),
                 F.sum(F.when(scale.passed(F.col("g")), F.col("n")).otherwise(0)).alias("n_passed"))
            .select("export_id", F.col("cutoff_pct").cast("int"), F.col("n_students").cast("long"),
                    F.col("n_passed").cast("long"),
                    F.try_divide(F.col("n_passed") * 100.0, F.col("n_students")).alias("pass_pct")))


def grade_quantiles_approx(t: ExamTables, accuracy: int = 10000) -> DataFrame:
    """Approximate grade quartiles per export (a mergeable sketch, exact count)."""
    g = graded_cohort(t).filter(F.col("grade").isNotNull())
    q = F.percentile_approx("grade", [0.25, 0.5, 0.75], accuracy)
    return (g.groupBy("export_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("export_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75")))


# Reference SQL (DuckDB) for the queries above, over the landed tables.
PRIMARY_FORM_SQL = with_tables("""
SELECT export_id, arg_min(form, last_row_no) AS form, arg_min(test, last_row_no) AS test,
       arg_min(max_points, last_row_no) AS max_points
FROM forms GROUP BY export_id
""")

STUDENT_SCORES_SQL = with_tables("""
SELECT export_id, student_id, first_name, last_name, points, pct, position FROM student_scores
""")

STUDENT_GRADES_SQL = with_tables("""
SELECT export_id, student_id, first_name, last_name, points, pct, cutoff_pct, grade,
       round_even(round(grade, 9), 0)::INTEGER AS whole_grade, round(grade, 9) >= 5.5 AS passed, position
FROM student_grades
""")

STUDENT_GRADES_COMPAT_SQL = with_tables("""
SELECT export_id, student_id, points, cutoff_pct, grade, round_even(grade, 0)::INTEGER AS whole_grade,
       grade >= 5.5 AS passed
FROM student_grades
""")

_REQUIRED = """CASE WHEN {t} IS NULL THEN NULL WHEN {g} < 1 THEN 0.0 WHEN {g} > 10 THEN {t}
     WHEN {g} < 5.5 THEN ({g} - 1.0) * (c.cutoff_pct / 100.0) * {t} / 4.5
     ELSE {t} - (10.0 - {g}) * (1.0 - c.cutoff_pct / 100.0) * {t} / 4.5 END"""

CONVERSION_TABLE_SQL = with_tables(f"""
SELECT p.export_id, g.grade::INTEGER AS grade,
       {_REQUIRED.format(t='p.max_points', g='(g.grade - 0.5)')} AS points_from,
       {_REQUIRED.format(t='p.max_points', g='(g.grade + 0.5)')} AS points_to
FROM (SELECT export_id, arg_min(max_points, last_row_no) AS max_points FROM forms GROUP BY export_id) p
JOIN accepted_cutoffs c ON c.export_id = p.export_id, range(1, 11) g(grade)
""")

PASS_RATE_SQL = with_tables("""
SELECT export_id, count(grade) AS n_students, count(*) FILTER (WHERE round(grade, 9) >= 5.5) AS n_passed,
       100.0 * count(*) FILTER (WHERE round(grade, 9) >= 5.5) / nullif(count(grade), 0) AS pass_pct
FROM student_grades GROUP BY export_id
""")

FORM_PASS_RATES_SQL = with_tables("""
SELECT export_id, form, count(grade) AS n_students, count(*) FILTER (WHERE round(grade, 9) >= 5.5) AS n_passed,
       100.0 * count(*) FILTER (WHERE round(grade, 9) >= 5.5) / nullif(count(grade), 0) AS pass_pct,
       avg(grade) AS mean_grade
FROM student_grades GROUP BY export_id, form
""")

GRADE_HISTOGRAM_SQL = with_tables("""
SELECT e.export_id, g.grade::INTEGER AS grade,
       (SELECT count(*) FROM student_grades s
        WHERE s.export_id = e.export_id AND round_even(round(s.grade, 9), 0) = g.grade) AS n_students
FROM (SELECT DISTINCT export_id FROM student_grades) e, range(1, 11) g(grade)
""")

EXAM_SUMMARY_SQL = with_tables("""
SELECT p.export_id, p.form, p.test, p.max_points, c.cutoff_pct,
       p.max_points * c.cutoff_pct / 100.0 AS pass_points, 2 * c.cutoff_pct - 100.0 AS guess_pct,
       CASE WHEN c.cutoff_pct IS NOT NULL THEN r.pass_pct END AS pass_pct
FROM (SELECT export_id, arg_min(form, last_row_no) AS form, arg_min(test, last_row_no) AS test,
             arg_min(max_points, last_row_no) AS max_points FROM forms GROUP BY export_id) p
LEFT JOIN accepted_cutoffs c ON c.export_id = p.export_id
LEFT JOIN (SELECT export_id,
                  100.0 * count(*) FILTER (WHERE round(grade, 9) >= 5.5) / nullif(count(grade), 0) AS pass_pct
           FROM student_grades GROUP BY export_id) r ON r.export_id = p.export_id
""")

CUTOFF_SWEEP_SQL = with_tables("""
SELECT export_id, cutoff_pct::INTEGER AS cutoff_pct, count(grade) AS n_students,
       count(*) FILTER (WHERE round(grade, 9) >= 5.5) AS n_passed,
       100.0 * count(*) FILTER (WHERE round(grade, 9) >= 5.5) / nullif(count(grade), 0) AS pass_pct
FROM (
    SELECT s.export_id, k.cutoff_pct,
           CASE WHEN s.points IS NULL OR s.max_points IS NULL THEN NULL
                WHEN s.points < 0 THEN 1.0
                WHEN s.points > s.max_points THEN 10.0
                WHEN s.points < (k.cutoff_pct / 100.0) * s.max_points
                    THEN 1.0 + 4.5 * s.points / ((k.cutoff_pct / 100.0) * s.max_points)
                WHEN (1.0 - k.cutoff_pct / 100.0) * s.max_points = 0 THEN NULL
                ELSE 10.0 - 4.5 * (s.max_points - s.points) / ((1.0 - k.cutoff_pct / 100.0) * s.max_points)
           END AS grade
    FROM student_scores s, (SELECT i::DOUBLE AS cutoff_pct FROM range(1, 100) r(i)) k
)
GROUP BY export_id, cutoff_pct
""")
