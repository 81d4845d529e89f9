"""Points distributions per question and unit, and their stacked-bar layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.model import ExamTables
from examlens.operators.exams import with_tables


def points_distribution(t: ExamTables, question_id: str | None = None) -> DataFrame:
    """How many graded answers got each points value, per question (NULL points grouped).

    Answers are counted per (question, points) before they meet the question
    metadata, so only the small count table takes part in the join.
    """
    a = t.answers.filter("graded")
    if question_id is not None:
        a = a.filter(F.col("question_id") == question_id)
    counts = a.groupBy("export_id", "question_id", "points").agg(F.count(F.lit(1)).alias("n_answers"))
    meta = t.questions.select("export_id", "question_id", "name", "unit", "question_pos")
    return counts.join(meta, ["export_id", "question_id"], "inner")


def unit_points_distribution(t: ExamTables, unit: str | None = None) -> DataFrame:
    """The points distribution of each unit's questions ('' is a unit, NULL is not)."""
    d = points_distribution(t).filter(F.col("unit").isNotNull())
    if unit is not None:
        d = d.filter(F.col("unit") == unit)
    return d.select("export_id", "unit", "question_id", "name", "points", "n_answers")


def stacked_segments(distribution: DataFrame) -> DataFrame:
    """Where each points value's bar segment starts, its midpoint and its colour class.

    Within a question, segments run in ascending points with the NULL group
    last; a question has only as many segments as distinct points values.
    """
    w = (Window.partitionBy("export_id", "question_id").orderBy(F.asc_nulls_last("points"))
         .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum("n_answers").over(w), F.lit(0)).cast("long")
    return (distribution.withColumn("offset", offset)
            .select("export_id", "question_id", "points", "n_answers", "offset",
                    (F.col("offset") + F.col("n_answers") / 2.0).alias("midpoint"),
                    F.bround("points", 0).cast("int").alias("colour_index")))


# Reference SQL (DuckDB) for the queries above, over the landed tables.
POINTS_DISTRIBUTION_SQL = with_tables("""
SELECT export_id, question_id, name, points, count(*) AS n_answers FROM graded
GROUP BY export_id, question_id, name, points
""")

UNIT_POINTS_DISTRIBUTION_SQL = with_tables("""
SELECT export_id, unit, question_id, name, points, count(*) AS n_answers FROM graded
WHERE unit IS NOT NULL GROUP BY export_id, unit, question_id, name, points
""")

STACKED_SEGMENTS_SQL = with_tables("""
SELECT export_id, question_id, points, n_answers, seg_start AS "offset", seg_start + n_answers / 2.0 AS midpoint,
       round_even(points, 0)::INTEGER AS colour_index
FROM (
    SELECT *, coalesce(sum(n_answers) OVER (PARTITION BY export_id, question_id ORDER BY points ASC NULLS LAST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS seg_start
    FROM (SELECT export_id, question_id, points, count(*) AS n_answers FROM graded
          GROUP BY export_id, question_id, points)
)
""")
