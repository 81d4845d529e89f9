"""The 1-10 grading scale as column expressions.

With points ``p``, maximum ``T`` and cutoff fraction ``c``, the scale is
piecewise linear through (0, 1), (cT, 5.5) and (T, 10); cases are tried in
order.  ``required_points`` is its inverse: the points that earn a grade.
Both are native expressions, so a whole cohort is graded inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS_GRADE = 5.5
LOWEST_GRADE = 1.0
HIGHEST_GRADE = 10.0


def grade(points: Column, max_points: Column, cutoff_pct: Column) -> Column:
    """Grade on the 1-10 scale, evaluated in the order the formula is written.

    NULL when points or maximum is NULL or a division by zero occurs.
    """
    c = cutoff_pct / F.lit(100.0)
    p, t = points, max_points
    return (F.when(p.isNull() | t.isNull(), F.lit(None).cast("double"))
            .when(p < 0, F.lit(LOWEST_GRADE))
            .when(p > t, F.lit(HIGHEST_GRADE))
            .when(p < c * t, F.lit(1.0) + F.try_divide(F.lit(4.5) * p, c * t))
            .otherwise(F.lit(10.0) - F.try_divide(F.lit(4.5) * (t - p), (F.lit(1.0) - c) * t)))


def settled(grade_value: Column) -> Column:
    """The grade rounded to 9 decimals, so a student exactly on the cutoff reads 5.5."""
    return F.bround(grade_value, 9)


def whole_grade(grade_value: Column) -> Column:
    """Grade rounded to an integer, halves to even (4.5 gives 4, 5.5 gives 6)."""
    return F.bround(grade_value, 0).cast("int")


def passed(grade_value: Column) -> Column:
    return grade_value >= F.lit(PASS_GRADE)


def required_points(target_grade: Column, max_points: Column, cutoff_pct: Column) -> Column:
    """Points needed for ``target_grade``: the inverse of :func:`grade`.

    Below 1 gives 0 and above 10 gives the maximum.
    """
    c = cutoff_pct / F.lit(100.0)
    g, t = target_grade, max_points
    return (F.when(t.isNull(), F.lit(None).cast("double"))
            .when(g < 1, F.lit(0.0))
            .when(g > 10, t.cast("double"))
            .when(g < PASS_GRADE, (g - F.lit(1.0)) * c * t / F.lit(4.5))
            .otherwise(t - (F.lit(10.0) - g) * (F.lit(1.0) - c) * t / F.lit(4.5)))
