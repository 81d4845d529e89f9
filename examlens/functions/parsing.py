"""Column expressions that read export cells.

Every cell of an export is text.  These expressions turn cells into numbers,
booleans and identifiers with native Spark functions only, so they stay
inside whole-stage code generation.  None of them raises on odd input: a cell
that does not read is NULL (or 0 in the compatibility reading).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with ',' or '.' as the decimal point and an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$"
# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The longest leading decimal number with '.' as the point, after white space:
# how a numeric-prefix reading of text (as a lenient SQL engine does) sees it.
NUMERIC_PREFIX_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
# Multiple-choice responses and keys join their choices with a pipe and a space.
CHOICE_SEPARATOR = r"\| "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_points(c) -> Column:
    """Points or maximum cell to double: trimmed, ',' read as decimal point.

    Blank or unparsable text gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), F.translate(t, ",", ".").try_cast("double"))


def parse_points_compat(c) -> Column:
    """Points as a numeric-prefix reading sees them: '1,5' is 1, blank is 0."""
    prefix = F.regexp_extract(F.coalesce(_col(c), F.lit("")), NUMERIC_PREFIX_PATTERN, 1)
    return F.coalesce(F.when(prefix != "", prefix.try_cast("double")), F.lit(0.0))


def is_bad_number(c) -> Column:
    """True for a non-blank cell that does not read as a decimal number."""
    t = F.trim(_col(c))
    return (t != "") & ~t.rlike(DECIMAL_PATTERN)


def parse_integer(c, to: str = "bigint") -> Column:
    """Counter cell to an integer; NULL unless the trimmed cell is an integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(to))


def canonical_student(c) -> Column:
    """Student number as one key: trimmed, leading zeros of an all-digit number dropped.

    '007' and '7' are one student; '000' becomes '0'.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, r"^0+(?=.)", "")).otherwise(t)


def is_graded(c) -> Column:
    """The graded flag is exactly the text 'Ja'."""
    return F.coalesce(_col(c) == F.lit("Ja"), F.lit(False))


def split_choices(c) -> Column:
    """Split a response or key on the literal pipe-plus-space; tokens are not trimmed."""
    return F.split(_col(c), CHOICE_SEPARATOR)
