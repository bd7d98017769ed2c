"""The indicator database over JDBC: parallel extract and batched keyed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epizone.operators.dedupe import dedupe_first_wins
from epizone.operators.joins import insert_if_absent
from epizone.session import work_root


def jdbc_extract(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 split_column: str | None = None, lower: int | None = None,
                 upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a whole database table, in ``partitions`` parallel ranges of a numeric column."""
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=props)


def jdbc_load(spark: SparkSession, rows: DataFrame, url: str, table: str,
              properties: dict | None = None, key: str = "location",
              order_by=("batch_id", "row_no"), batch_size: int = 10_000) -> DataFrame:
    """Insert the first row sent of each key the table does not hold yet; return them.

    Rows with a NULL key are rejected, stored rows never change, and a rerun inserts
    nothing.  Writes are batched inserts from every task.
    """
    props = dict(properties or {})
    stored = spark.read.jdbc(url, table, properties=props).select(key)
    firsts = dedupe_first_wins(rows, key, order_by)
    fresh = insert_if_absent(firsts, stored, key).drop(*[c for c in order_by if c in rows.columns])
    # Materialise the new rows first: the returned frame must not be re-read after the insert.
    work_root(spark)
    fresh = fresh.checkpoint(eager=True)
    fresh.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append",
                                                         properties=props)
    return fresh
