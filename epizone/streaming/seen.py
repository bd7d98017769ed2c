"""Telling repeats in a stream by what the stream has written, without state that grows.

Copies of a row share its time.  Output is written in one folder per micro-batch and, inside it,
per UTC day of that time, so a batch looks for its keys only among the days that it holds itself.
A batch that is run again sees what earlier batches wrote and replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epizone.sources.versions import batch_folder


def utc_day(time: str) -> Column:
    """UTC calendar day of a timestamp; a missing time counts as the first day of 1970."""
    days = F.floor(F.unix_micros(F.col(time)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(F.coalesce(days, F.lit(0)))


def days_of(rows: DataFrame) -> list:
    """The distinct days of rows that have a ``day`` column."""
    return [r.day for r in rows.select("day").distinct().collect()]


def rows_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written by :func:`write_by_day`, with its ``batch`` and ``day``."""
    folders = [T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())]
    return spark.read.schema(T.StructType([*schema.fields, *folders])).parquet(path)


def first_seen(batch: DataFrame, path: str, batch_id: int, keys, time: str) -> DataFrame:
    """One row for each key that no earlier batch wrote to ``path``, with its ``day``."""
    rows = batch.dropDuplicates(list(keys)).withColumn("day", utc_day(time))
    schema = T.StructType([batch.schema[k] for k in keys])
    try:
        written = rows_by_day(batch.sparkSession, path, schema)
    except AnalysisException:  # nothing was written yet
        return rows
    days = days_of(batch.select(utc_day(time).alias("day")))
    earlier = written.where((F.col("batch") < batch_id) & F.col("day").isin(days))
    return rows.join(earlier.select(*keys), list(keys), "left_anti").select(*rows.columns)


def write_by_day(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the batch's folder, replacing that of an earlier attempt, with a folder per day."""
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
        batch_folder(path, batch_id))
