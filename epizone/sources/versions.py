"""Tables kept as numbered versions: one folder per version (or micro-batch) id.

Writing a version overwrites only its own folder, so replaying the same id rewrites the
same content, and a write that did not finish leaves earlier versions untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_folder(path: str, batch_id: int) -> str:
    """Output folder of one micro-batch; rewriting it on a replay gives the same content."""
    return f"{path}/batch={batch_id:012d}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite the folder of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_all_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Union of every micro-batch folder written by :func:`write_batch`."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


def read_last_batch(spark: SparkSession, path: str, schema: T.StructType,
                    before: int | None = None) -> DataFrame:
    """The folder of the highest version id (below ``before`` when given)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    every = spark.read.schema(full).parquet(path)
    if before is not None:
        every = every.where(F.col("batch") < F.lit(before))
    last = every.agg(F.max("batch")).first()[0]
    if last is None:
        raise LookupError(f"no version of {path} before {before}")
    return every.where(F.col("batch") == F.lit(last)).select(*schema.fieldNames())
