"""Constant columns over many partitions, where merged variances may not be exactly 0."""

from __future__ import annotations

from pyspark.sql import functions as F

from epizone.functions.stats import safe_corr
from epizone.operators.clustering import feature_scales, weighted_scales


def test_constant_columns_have_no_correlation_and_no_scale(spark):
    rows = spark.range(700).select(
        (F.col("id") % 10).alias("g"), (0.83 + F.col("id") % 10 / 100).alias("same"),
        F.col("id").cast("double").alias("x"), F.lit(1.0).alias("weight")).repartition(7)
    found = rows.groupBy("g").agg(safe_corr("same", "x").alias("r")).collect()
    assert [r.r for r in found] == [None] * 10
    one = rows.where("g = 0")
    assert feature_scales(one, ["same", "x"])[0] == 0
    assert weighted_scales(one, ["same", "x"])[0] == 0
