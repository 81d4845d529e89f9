"""Positions and running totals within a group.

Reports list rows in a fixed order and expose that order as a ``position``
column.  Two ways to number rows:

* ``small_group_position``: ``row_number()`` over a window per group, for
  groups whose size is bounded by a header (questions of an export, units of
  a student).
* ``position_within`` / ``running_total``: the same for groups of any size
  (students of an export, where one campus-wide test may hold a large share
  of all sittings).  Rows are range-partitioned on (group, order), so one
  group spreads over many slices; each slice is summed locally and a small
  per-slice table supplies the offsets.  No group is gathered into one task.
  The sliced rows are saved under the shared checkpoint folder first, so
  the local sums and the slice totals read the same slices even if an
  executor is lost and a slice has to be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.session import saved


def small_group_position(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         name: str = "position") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def _in_slices(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows in order, with the slice that each falls in and its number there."""
    keys = [F.col(g) for g in group] + list(order)
    return saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_slice", F.spark_partition_id())
                 .withColumn("_seq", F.monotonically_increasing_id()), "slices")


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column], weight: Column,
                  name: str) -> DataFrame:
    """Sum of ``weight`` over the rows before each row of its group, in ``order``.

    ``order`` must be a total order within a group (end it with a unique key),
    so that every recomputation orders rows the same way.
    """
    sliced = _in_slices(df.withColumn("_w", weight.cast("long")), group, order)
    local = Window.partitionBy("_slice", *group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_slice", *group).agg(F.sum("_w").alias("_slice_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group,
                            F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"))
    return (sliced.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
            .join(offsets, ["_slice", *group])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_w", "_slice", "_seq", "_offset", "_local"))


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    name: str = "position") -> DataFrame:
    """``row_number() over (partition by group order by order)`` for unbounded groups.

    A group's rows in a slice have numbers in a row, so their positions follow from the first one.
    """
    sliced = _in_slices(df, group, order)
    parts = sliced.groupBy("_slice", *group).agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_slice", *group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (sliced.join(offsets, ["_slice", *group]).withColumn(name, (F.col("_seq") + F.col("_offset")).cast("int"))
            .drop("_slice", "_seq", "_offset"))
