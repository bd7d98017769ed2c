"""Joins against the indicator dimension and keyed inserts.

The dimension is broadcast only after its rows and bytes have been checked against
``config.JOINS``; a larger dimension is joined with a shuffle, where
adaptive execution splits the partitions of a hot key on the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone import config


def within_limits(dim: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether ``dim`` is small enough, looking at no more than ``max_rows + 1`` rows.

    A value counts as 8 bytes, and a text as its own length besides.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in dim.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(dim.columns)))
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(dim: DataFrame, max_rows: int | None = None,
                      max_bytes: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when it is within both limits, else unchanged."""
    if within_limits(dim, config.JOINS.broadcast_max_rows if max_rows is None else max_rows,
                     config.JOINS.broadcast_max_bytes if max_bytes is None else max_bytes):
        return F.broadcast(dim)
    return dim


def enrich_left_join(fact: DataFrame, dim: DataFrame, on: str = "location",
                     max_rows: int | None = None) -> DataFrame:
    """Left outer equi-join on one exact-text key; unmatched facts get NULL attributes."""
    return fact.join(checked_broadcast(dim, max_rows), on=on, how="left")


def match_flag(fact: DataFrame, dim: DataFrame, on: str = "location", flag: str = "matched",
               max_rows: int | None = None) -> DataFrame:
    """Add a boolean column: does the key equal some dimension key as exact text."""
    keys = dim.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = fact.join(checked_broadcast(keys, max_rows), on=on, how="left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).select(
        *fact.columns, flag)


def insert_if_absent(incoming: DataFrame, existing: DataFrame, key: str = "location",
                     max_rows: int | None = None) -> DataFrame:
    """Incoming rows with a non-NULL key that no existing row holds; repeats stay."""
    stored = existing.select(key).where(F.col(key).isNotNull())
    fresh = incoming.where(F.col(key).isNotNull()).join(
        checked_broadcast(stored, max_rows), on=key, how="left_anti")
    return fresh.select(*incoming.columns)
