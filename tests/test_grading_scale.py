"""The grading scale over every cutoff 10-99 and maximum 1-99, each sweep one DataFrame."""

from pyspark.sql import functions as F

from examlens.functions import grading as scale


def sweep(spark):
    grid = spark.range(10, 100).select(F.col("id").cast("double").alias("cutoff_pct"),
                                       F.explode(F.sequence(F.lit(1), F.lit(99))).alias("m"))
    return grid.select("cutoff_pct", F.col("m").cast("double").alias("max_points"))


def test_zero_points_is_one(spark):
    df = sweep(spark).withColumn("g", scale.grade(F.lit(0.0), F.col("max_points"), F.col("cutoff_pct")))
    assert df.count() == 8910
    assert df.filter(F.col("g") != 1.0).count() == 0


def test_full_points_is_ten(spark):
    df = sweep(spark).withColumn("g", scale.grade(F.col("max_points"), F.col("max_points"), F.col("cutoff_pct")))
    assert df.filter(F.col("g") != 10.0).count() == 0


def test_cutoff_points_is_pass_grade(spark):
    p = F.col("max_points") * F.col("cutoff_pct") / 100.0
    df = sweep(spark).withColumn("g", scale.grade(p, F.col("max_points"), F.col("cutoff_pct")))
    assert df.filter(F.abs(F.col("g") - 5.5) > 1e-7).count() == 0


def test_round_trip(spark):
    base = sweep(spark).select("*", F.explode(F.sequence(F.lit(0), F.col("max_points").cast("int") - 1))
                               .alias("points"))
    g = scale.grade(F.col("points").cast("double"), F.col("max_points"), F.col("cutoff_pct"))
    back = scale.required_points(g, F.col("max_points"), F.col("cutoff_pct"))
    df = base.withColumn("back", back)
    assert df.count() == 445500
    assert df.filter(F.abs(F.col("back") - F.col("points")) > 1e-7).count() == 0


def test_boundary_pass_settled_and_compat(spark):
    row = spark.range(1).select(scale.grade(F.lit(33.0), F.lit(60.0), F.lit(55.0)).alias("g")).collect()[0]
    assert row["g"] < 5.5
    settled = spark.range(1).select(scale.passed(scale.settled(F.lit(row["g"]))).alias("p")).collect()[0]["p"]
    assert settled is True


def test_whole_grade_half_to_even(spark):
    out = spark.range(1).select(scale.whole_grade(F.lit(4.5)).alias("a"), scale.whole_grade(F.lit(6.5)).alias("b"),
                                scale.whole_grade(F.lit(5.5)).alias("c")).collect()[0]
    assert (out["a"], out["b"], out["c"]) == (4, 6, 6)
