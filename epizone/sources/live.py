"""Tables made of folders, of which readers see only those that are complete.

A table's folder holds its data folders and a list of the live ones.  Data is first written to
a folder of its own; then one new version of the list makes it visible and, if need be, drops
the folders that it replaces.  So a stop at any point leaves the table as it was before or as
it is after, and readers never meet half a copy.  One job at a time may change a table.
Folders that left the list stay in storage, for readers still at work; its lifecycle rules
can remove them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epizone.session import rows_unsorted
from epizone.sources.versions import read_last_batch, write_batch

LIST_SCHEMA = T.StructType([T.StructField("folder", T.StringType())])
#: Folders whose files are smaller than this on average are worth merging.
SMALL_FILE_BYTES = 64 << 20


def new_folder(root: str) -> str:
    """A data folder that isn't in use yet, under the table's folder."""
    return f"{root}/part={uuid.uuid4().hex}"


def live_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that make up the table; none before the first is published."""
    try:
        return sorted(r.folder for r in read_last_batch(spark, f"{root}/live", LIST_SCHEMA).collect())
    except (AnalysisException, LookupError):
        return []


def publish(spark: SparkSession, root: str, folders: list[str]) -> None:
    """Make these complete folders the whole table, in one step.

    The list is a single file, which appears as a whole or not at all.
    """
    rows = spark.createDataFrame([(f,) for f in folders], LIST_SCHEMA)
    write_batch(rows.coalesce(1), f"{root}/live", time.time_ns() // 1000)


def append_rows(df: DataFrame, root: str, by: str = "continent") -> str:
    """Add rows to the table as one more folder, partitioned by ``by``."""
    spark, folder = df.sparkSession, new_folder(root)
    with rows_unsorted(spark):
        df.write.partitionBy(by).parquet(folder)
    publish(spark, root, [*live_folders(spark, root), folder])
    return folder


def _read(spark: SparkSession, root: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(full).option("basePath", root).parquet(*folders).select(
        *schema.fieldNames())


def read_live(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of the table as published now."""
    return _read(spark, root, schema, live_folders(spark, root))


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """``part``, the partition columns, ``path`` and ``length`` of every live data file."""
    return spark.read.format("binaryFile").option("basePath", root).load(
        live_folders(spark, root)).drop("content", "modificationTime")


def compact(spark: SparkSession, root: str, schema: T.StructType, by: str = "continent",
            small_bytes: int = SMALL_FILE_BYTES) -> list[str]:
    """Merge the folders with small files into one with well-sized files; return those merged.

    Rows and their values stay as they are.  Folders with large files aren't touched, so the
    work follows what was appended since the last run, not the table's size.
    """
    folders = live_folders(spark, root)
    if not folders:
        return []
    sizes = data_files(spark, root).groupBy("part").agg(F.avg("length").alias("size"))
    small = {f"{root}/part={r.part}" for r in sizes.where(F.col("size") < small_bytes).collect()}
    merged = [f for f in folders if f in small]
    if len(merged) < 2:
        return []
    folder = new_folder(root)
    with rows_unsorted(spark):
        _read(spark, root, schema, merged).hint("rebalance", by).write.partitionBy(by).parquet(folder)
    publish(spark, root, [f for f in folders if f not in small] + [folder])
    return merged
