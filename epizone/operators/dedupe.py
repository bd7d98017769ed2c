"""De-duplication by key: first sent, newest fetched, and exact repeated lines.

All three reduce with aggregates that combine map-side (``min_by``/``max_by``/``first``),
so a key holding a large share of the rows is pre-reduced in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epizone.operators.joins import checked_broadcast
from epizone.session import work_root


def pick_per_key(df: DataFrame, key, order: Column, newest: bool) -> DataFrame:
    """One row per key: the one with the greatest (``newest``) or smallest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    row = F.struct(*[F.col(c) for c in df.columns])
    chooser = F.max_by if newest else F.min_by
    return df.groupBy(*keys).agg(chooser(row, order).alias("_row")).select("_row.*")


def dedupe_first_wins(df: DataFrame, key: str = "location",
                      order_by=("batch_id", "row_no")) -> DataFrame:
    """Per non-NULL key, the row with the smallest ``order_by``; NULL keys never appear."""
    order = F.struct(*[F.col(c) for c in order_by])
    return pick_per_key(df.where(F.col(key).isNotNull()), key, order, newest=False)


def report_recency(fetched_at: str = "fetched_at", fetch_id: str = "fetch_id",
                   row_no: str = "row_no") -> Column:
    """Sort key of report newness: later fetch, then greater fetch id, then earlier line."""
    return F.struct(F.col(fetched_at), F.col(fetch_id), -F.col(row_no))


def latest_per_key(df: DataFrame, key: str = "location") -> DataFrame:
    """Per key, the newest report row (see :func:`report_recency`).

    First a narrow hash aggregate finds each key's latest fetch time; it has one row per
    key and is checkpointed to the shared folder, so its size check and its broadcast
    read it once.  A broadcast join then keeps only the lines at that time (one file's
    worth per key), and the full tie-break runs on those few rows.  No step sorts or
    shuffles the whole feed, and a key holding most lines adds no work to any one task.
    """
    work_root(df.sparkSession)
    when = F.coalesce(F.unix_micros(F.col("fetched_at")), F.lit(-(2 ** 62)))
    newest = (df.groupBy(F.col(key).alias("_key")).agg(F.max(when).alias("_newest"))
              .checkpoint(eager=True))
    picked = df.join(checked_broadcast(newest), F.col(key).eqNullSafe(F.col("_key")))
    candidates = picked.where(when == F.col("_newest")).select(*df.columns)
    return pick_per_key(candidates, key, report_recency(), newest=True)


def dedupe_lines(df: DataFrame, keys=("fetch_id", "row_no")) -> DataFrame:
    """One row per line key (fetch_id, row_no), for feeds where rows sharing it are copies.

    Because copies are identical, a hash ``distinct`` over the whole row keeps exactly one
    row per key.  Copies come from different files and seldom meet before the shuffle, so rows
    are dealt out by key first: a task then holds its share of the lines, not those of a
    whole input split.  For rows that share a key but differ, pick one explicitly with
    :func:`pick_per_key`.
    """
    return df.repartition(*keys).distinct()
