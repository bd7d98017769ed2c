"""What a refresh changed in the published reports, as their readers see it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.plans import refined
from epizone.session import fresh_dir
from epizone.sources import catalog

#: Reports of few rows, each with the column that tells its rows apart.
COMPARED = {"continent_stats": "continent", "numeric_summary": None,
            "correlation_analysis": "continent", "hdi_analysis": "hdi_category"}


def figures(rows: DataFrame, report: str, key: str | None, measures, keep=()) -> DataFrame:
    """The ``keep`` columns, then ``report, row_key, measure, value`` for each of the measures."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                for c in measures])).alias("figure")
    row_key = F.col(key) if key else F.lit(None).cast("string")
    return rows.select(*keep, F.lit(report).alias("report"), row_key.alias("row_key"), pairs).select(
        *keep, "report", "row_key", "figure.*")


def read_figures(spark: SparkSession, database: str, names) -> DataFrame:
    """Every figure of the registered reports: ``report, row_key, measure, value``, stored.

    The reports' files may change afterwards; what was read doesn't.
    """
    parts = []
    for name in names:
        key, table = COMPARED[name], f"`{database}`.`{name}`"
        spark.catalog.refreshTable(table)
        own = spark.table(table)
        parts.append(figures(own, name, key, [c for c in own.columns if c != key]))
    found = reduce(DataFrame.union, parts)
    path = fresh_dir(spark, "report-figures")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def compare_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """``report, row_key, measure, before, after`` for every figure found in either reading."""
    every = before.select("*", F.lit(1).alias("reading")).union(after.select("*", F.lit(2)))
    return every.groupBy("report", "row_key", "measure").agg(
        *[F.max(F.when(F.col("reading") == k, F.col("value"))).alias(name)
          for k, name in ((1, "before"), (2, "after"))])


def refresh_changes(spark: SparkSession, before: DataFrame, after: DataFrame,
                    refined_path: str) -> DataFrame:
    """Refresh the reports from two states of the trusted rows and compare what readers get.

    Both refreshes write to the same folders.  A report's table is created when it is first
    written, and read by its name after each refresh.  The tables' database is dropped again;
    their files stay.  A state without rows writes nothing.
    """
    database, readings = f"epizone_changes_{uuid.uuid4().hex[:8]}", []
    empty = spark.createDataFrame([], "report string, row_key string, measure string, value double")
    spark.sql(f"CREATE DATABASE `{database}`")
    try:
        known: list[str] = []
        for trusted in (before, after):
            if trusted.limit(1).count():
                for name, written, _ in refined.write_reports(spark, trusted, refined_path, tuple(COMPARED)):
                    if written and name not in known:
                        catalog.register_report_table(
                            spark, database, name, refined.REPORT_SCHEMAS[name],
                            refined.report_path(refined_path, name))
                        known.append(name)
            readings.append(read_figures(spark, database, known) if known else empty)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
    return compare_figures(*readings)
