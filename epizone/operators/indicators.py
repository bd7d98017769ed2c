"""Repair and history of the location indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epizone import config

# Columns whose three-decimal figures may have lost their decimal point.
MISSING_POINT_COLUMNS = (
    "population_density", "aged_65_older", "aged_70_older", "gdp_per_capita",
    "cardiovasc_death_rate", "handwashing_facilities", "human_development_index")


def lost_its_point(c: str) -> Column:
    """Whether a figure is a whole number from 1 to 999,999 that doesn't end in 0."""
    value = F.col(c)
    return F.coalesce((value % 1 == 0) & value.between(1, 999_999) & (value % 10 != 0),
                      F.lit(False))


def restore_decimal_points(indicators: DataFrame, columns=MISSING_POINT_COLUMNS) -> DataFrame:
    """Divide figures that lost their decimal point by 1,000 and count them in ``repaired``.

    A repaired figure is below 1,000 with three decimals, so a second run changes nothing.
    """
    repaired = sum(lost_its_point(c).cast("int") for c in columns)
    return indicators.select(
        *[F.when(lost_its_point(c), F.col(c) / 1000).otherwise(F.col(c)).alias(c)
          if c in columns else F.col(c) for c in indicators.columns],
        repaired.alias("repaired"))


def indicator_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each location's indicators, with the batches that opened and ended it.

    A stored row is its location's first version.  Of a location's rows in one batch the last
    counts, and opens a version only if a figure differs from the version before; so a batch
    applied again adds none.  A location has at most one row per batch when the versions are
    put in order.
    """
    values = ["continent", *config.INDICATOR_COLUMNS]
    figures = F.struct(*values).alias("figures")
    sent = (updates.where(F.col("location").isNotNull())
            .groupBy("location", F.col("batch_id").alias("from_batch"))
            .agg(F.max_by(figures, "row_no").alias("figures")))
    first = stored.select("location", F.lit(None).cast("long").alias("from_batch"), figures)
    in_order = Window.partitionBy("location").orderBy(F.col("from_batch").asc_nulls_first())
    changed = (first.unionByName(sent)
               .withColumn("_new", F.row_number().over(in_order) == 1)
               .withColumn("_before", F.lag("figures").over(in_order))
               .where(F.col("_new") | ~F.col("figures").eqNullSafe(F.col("_before"))))
    return changed.select(
        "location", F.row_number().over(in_order).cast("long").alias("version"), "from_batch",
        F.lead("from_batch").over(in_order).alias("to_batch"), "figures.*")
