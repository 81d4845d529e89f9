"""Distributed positions equal a plain row_number, also with one very large group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from examlens.operators.ranking import position_within, running_total


def test_position_within_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17).alias("g"),
        (F.col("id") * 7919 % 101).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    got = position_within(df, ["g"], order).select("k", "position")
    want = df.select("k", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("position"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_running_total_is_sum_before(spark):
    df = spark.range(0, 1000).select((F.col("id") % 4).alias("g"), F.col("id").alias("k"), (F.col("id") % 5).alias("w"))
    got = running_total(df, ["g"], [F.col("k")], F.col("w"), "before").select("k", "before")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", F.coalesce(F.sum("w").over(w), F.lit(0)).alias("before"))
    assert got.exceptAll(want).count() == 0
