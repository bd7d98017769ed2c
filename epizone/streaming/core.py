"""Stream sources and running a stream to completion.

Per-batch output folders come from :mod:`epizone.sources.versions`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a glob of itself."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, in file order, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything available and stop."""
    query.awaitTermination()
    return query
