"""Number and text formatting for Markdown reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(c: Column, digits: int = 1) -> Column:
    """Number with ``digits`` decimals, half to even on the binary value; NULL prints ''.

    ``format_number`` with a DecimalFormat pattern rounds the exact binary
    value half-to-even, as printf-style formatting does.
    """
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.coalesce(F.call_function("format_number", c.cast("double"), F.lit(pattern)), F.lit(""))


def plain_number(c: Column) -> Column:
    """'12' for a whole number, '12.5' otherwise; NULL prints ''."""
    d = c.cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
    return F.coalesce(F.when(whole, d.cast("long").cast("string")).otherwise(d.cast("string")), F.lit(""))


def integer_text(c: Column) -> Column:
    return F.coalesce(c.cast("long").cast("string"), F.lit(""))


def escape_pipes(c: Column) -> Column:
    """A pipe would split a Markdown table cell; show it as '/'."""
    return F.translate(F.coalesce(c, F.lit("")), "|", "/")


def underline(c: Column, char: str) -> Column:
    """A Markdown heading rule as long as the heading text."""
    return F.repeat(F.lit(char), F.length(F.coalesce(c, F.lit(""))))


def cells(*parts: Column) -> Column:
    """A Markdown table line: cells joined by ' | '."""
    return F.concat_ws(" | ", *[F.coalesce(p, F.lit("")) for p in parts])
