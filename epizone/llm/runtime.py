"""Shared plumbing of the training-data operators: input tables, stored steps, shipped code."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import epizone
from epizone.session import fresh_dir, table_path

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Functions that run in Python workers are found there by module name, also where the
    package is only on the submitting machine's path.
    """
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        root = os.path.dirname(os.path.dirname(os.path.abspath(epizone.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="epizone-code-"), "epizone_code")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", root, "epizone"))
        _SHIPPED.add(app)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables as a DataFrame."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of these files, never a
    recomputation, and values such as partition ids stay as first written.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renamed_apart(df: DataFrame, *keep: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with every column but ``keep`` renamed, so that no step's own columns clash with it.

    Also returns the expressions that give all columns their names back.
    """
    names = {c: c if c in keep else f"column {k}" for k, c in enumerate(df.columns)}
    return (df.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]),
            [F.col(f"`{n}`").alias(c) for c, n in names.items()])


def with_running_total(df: DataFrame, value: str, out: str, order: list[str],
                       by: str | None = None) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows, in ``order``, per ``by`` when given.

    Rows are dealt out by ranges of (``by``, ``order``), summed inside each range, and
    shifted by the totals of the ranges before it, so no key is ever ordered in one task.
    ``order`` must name each row uniquely.
    """
    from pyspark.sql import Window

    keys = [by] if by else []
    ranged = stored(df.repartitionByRange(*keys, *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range", *keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = totals.select("_range", *keys, F.coalesce(F.sum("_sum").over(before), F.lit(0))
                          .alias("_base"))
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    on = summed["_range"] == bases["_range"]
    if by:
        on = on & summed[by].eqNullSafe(bases[by])
    return summed.join(bases, on).select(
        *[summed[c] for c in df.columns], (F.col("_base") + F.col("_inside")).alias(out))
