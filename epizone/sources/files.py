"""File sources and sinks: raw CSV, partitioned and plain Parquet, single-file report CSV.

Every CSV read and write here uses the same dialect: a header line, comma separator,
double-quote quoting with doubled quotes as the escape, values kept with their spaces,
multi-line cells allowed and UTF-8 text.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epizone.session import fresh_dir
from epizone.sources import live

# Text form of timestamps in CSV files: ISO-8601 with microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


#: Most rows in one file of a landed copy: with line breaks in its cells, one task reads all of it.
ROWS_PER_FILE = 1_000_000


def files_by_header(spark: SparkSession, path: str, sep: str = ",") -> dict[tuple, list[str]]:
    """The CSV files of a file or folder, grouped by their column names and whether lines are rows.

    The key is ``(names, plain)``.  In ``plain`` files no cell holds a line break, so Spark can
    read parts of one file side by side.  Only line numbers and flags are aggregated, never
    the text.  A header can't span lines; files without one, or with a name twice, are malformed.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"))
    starts = lines.groupBy("file").agg(
        F.min(F.when(F.col("block") == 0, F.col("line"))).alias("line"),
        F.max(_needs_whole_file("value")).alias("whole")).collect()
    found: dict[tuple, list[str]] = {}
    if starts:
        firsts = F.broadcast(spark.createDataFrame(
            [(r.line, r.file, r.whole) for r in starts], "line long, name string, whole boolean"))
        headers = lines.join(firsts, "line").where("file = name").select(
            F.split("value", "\r")[0].alias("header"), "whole", "file")
        for row in headers.groupBy("header", "whole").agg(F.collect_list("file").alias("files")).collect():
            names = tuple(next(csv.reader([row.header.removeprefix("\ufeff")], delimiter=sep), ()))
            if len(set(names)) < len(names) or not names:
                raise ValueError(f"malformed header in {row.files[0]}")
            found.setdefault((names, not row.whole), []).extend(unquote(f) for f in row.files)
    if (empty := len(text.inputFiles()) - sum(map(len, found.values()))) > 0:
        raise ValueError(f"{empty} files in {path} have no header")
    return found


def lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether no cell of these CSV files holds a line break, so that they can be read in parts."""
    text = spark.read.option("lineSep", "\n").text(path)
    return not text.agg(F.max(_needs_whole_file("value"))).first()[0]


def _needs_whole_file(line: str) -> Column:
    """Whether a line shows that its file can't be read line by line.

    A cell that goes on in the next line leaves an odd number of quotes in this one.  Carriage
    returns and lines of mere spaces are also left to the reader of whole files.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    return (quotes % 2 == 1) | F.contains(line, F.lit("\r")) | F.col(line).rlike(r"^[\x00-\x20]+$")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", absent: str = "error", strict: bool = False) -> DataFrame:
    """Read CSV with a header.

    A given schema skips the inference pass over the data.  Its columns are found by their
    names in each file's own header, wherever they stand; others are left out.  A column that
    a file lacks is an error, or NULL in that file's rows with ``absent="null"``.  ``strict``
    also rejects lines with too few or too many cells where not all columns are read.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if strict:
        reader = reader.option("columnPruning", "false")
    parts = []
    for (header, plain), paths in sorted(files_by_header(spark, path, sep).items()):
        missing = [c for c in schema.names if c not in header]
        if missing and (absent == "error" or len(missing) == len(schema.names)):
            raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
        stored = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType())
                               for c in header])
        parts.append(reader.schema(stored).csv(paths, multiLine=not plain).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) if f.name in missing
              else F.col(f"`{f.name}`") for f in schema.fields]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def csv_write(df: DataFrame, path: str, single_file: bool = False, ordered: bool = False) -> int:
    """Overwrite ``path`` with CSV text; return the number of rows, counted as they are written.

    ``single_file`` writes exactly one file; otherwise none gets over ``ROWS_PER_FILE`` rows.
    An ``ordered`` result is collapsed with ``coalesce(1)``, which keeps the sort; anything
    else is moved to one partition with a shuffle so that the work before it stays parallel.
    """
    out = df
    if single_file:
        out = df.coalesce(1) if ordered else df.repartition(1)
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=0 if single_file else ROWS_PER_FILE).csv(path)
    return written.get["rows"]


def in_one_partition(df: DataFrame) -> DataFrame:
    """All rows in one partition, which receives little more than the values of the last column.

    Equal rows are sent once with their number, and rows that differ only in the last column as
    one row with a list.  Each task makes lists of its own, so none has to hold a whole group.
    """
    *others, last = df.columns
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    lists = counted.groupBy(*others, "_copies", F.col(last).isNull().alias("_null"),
                            F.spark_partition_id().alias("_task")).agg(F.collect_list(last).alias("_values"))
    return lists.repartition(1).select(
        *others, "_copies", F.explode_outer("_values").alias(last)).select(
        *df.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, with timestamps in the CSV timestamp format."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(field.name), CSV_TIMESTAMP_FORMAT).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)


def land_raw_file(spark: SparkSession, source: str, raw_path: str, columns: list[str]) -> str:
    """Copy a source CSV into the raw zone with every value kept as text.

    The source is read with all columns as strings (no trimming, no type inference), found by
    their names in its header.  It is copied aside in full before the previous copy in the
    raw zone is replaced, so a missing or malformed source leaves that one as it was.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    aside = fresh_dir(spark, "landing")
    # A file with line breaks in its cells is read by one task, which leaves several files.
    csv_scan(spark, source, schema).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(aside)
    csv_write(spark.read.schema(schema).parquet(aside), raw_path)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(aside)  # frees its space
    return raw_path


def land_raw_files(spark: SparkSession, source: str, raw_root: str, columns: list[str]) -> str:
    """Land source CSV files of different layouts as one raw copy; return its folder.

    Every value is taken as text from the column that its own file names.  Columns that a file
    lacks are NULL in its rows, and unknown ones are dropped.  The new copy takes the place of
    the last one only when it is complete (see :mod:`epizone.sources.live`), so a missing or
    malformed source file, or a stop at any point, leaves the last copy in force.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    folder = live.new_folder(raw_root)
    csv_scan(spark, source, schema, absent="null", strict=True).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)
    live.publish(spark, raw_root, [folder])
    return folder


def land_raw_table(df: DataFrame, raw_path: str, single_file: bool = True) -> str:
    """Snapshot a table to raw CSV with a header and no index column, replacing the last."""
    csv_write(df, raw_path, single_file=single_file, ordered=False)
    return raw_path


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; partition columns are recovered from folder names."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partitioned_parquet_sink(df: DataFrame, path: str, by: str = "continent",
                             balance_files: bool = True, tasks: int | None = None) -> str:
    """Overwrite a Parquet dataset with one folder per value of ``by``; NULL keys are kept.

    By default rows are distributed on ``by`` with a rebalance hint.  Adaptive execution
    splits a large folder's partition into advisory-sized pieces, so the number of files
    follows the data's size and no task receives a whole continent.  Without
    ``balance_files`` there is no shuffle, and every task writes a file into each folder it
    touches.  ``tasks`` instead spreads the rows round-robin over a fixed number of tasks.
    """
    out = df
    if tasks:
        out = df.repartition(tasks)
    elif balance_files:
        out = df.hint("rebalance", by)
    out.write.mode("overwrite").partitionBy(by).parquet(path)
    return path


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than the session has cores.

    A large input is read in many splits already and is returned unchanged (no shuffle).
    A small file with a single row group is read by one task; spreading it round-robin
    lets the parsing, joins and partial aggregates after the scan use every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parquet_sink(df: DataFrame, path: str) -> str:
    """Overwrite an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)
    return path


def csv_report_sink(df: DataFrame, path: str, single_file: bool = True,
                    ordered: bool = True) -> str:
    """Overwrite a report folder with CSV text and a header, by default as one file."""
    csv_write(df, path, single_file=single_file, ordered=ordered)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`csv_write` back with its own schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(
        path, multiLine=not lines_are_rows(spark, path))
