"""Stored state that takes in every fetched file exactly once.

Beside the state lies a record of the files whose rows it holds.  The state after new files and
their record are written to folders of their own, and one new list of live folders (see
:mod:`epizone.sources.live`) makes both visible together.  So a run stopped at any point
has taken in either all of its files or none, and running it again loses and repeats nothing.
One job at a time may change a state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epizone import config
from epizone.sources import live

#: What tells fetched files apart.
FILE_SCHEMA = config.schema_of("fetch_id bigint, fetched_at timestamp")
#: From this many folders on, the next run gathers the record in one.
MANY_FOLDERS = 100
_STATE = "/state="


def state_folder(spark: SparkSession, root: str) -> str | None:
    """Where the newest complete state lies; None before any file was taken in."""
    return next((f for f in live.live_folders(spark, root) if _STATE in f), None)


def _files(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(*folders)


def take_in(rows: DataFrame, root: str,
            merge: Callable[[DataFrame, str | None, str], None]) -> str | None:
    """Merge the rows of files that the state doesn't hold yet; return the new state's folder.

    ``merge(new_rows, old, new)`` writes the state with these rows to the folder ``new``, given
    the folder ``old`` of the state before (None at first).  It isn't called, and None
    is returned, if every file was taken in before.  A file must be complete when it is offered.
    """
    spark, keys = rows.sparkSession, FILE_SCHEMA.fieldNames()
    folders = live.live_folders(spark, root)
    old = next((f for f in folders if _STATE in f), None)
    records = [f for f in folders if f != old]
    files = rows.select(*keys).distinct()
    if records:
        files = files.join(_files(spark, records), keys, "left_anti")
    record = live.new_folder(root)
    files.write.parquet(record)
    taken = _files(spark, [record])
    if taken.isEmpty():
        return None
    new = live.new_folder(root).replace("/part=", _STATE)
    merge(rows.join(taken, keys, "left_semi").select(*rows.columns), old, new)
    records.append(record)
    if len(records) >= MANY_FOLDERS:
        gathered = live.new_folder(root)
        _files(spark, records).write.parquet(gathered)
        records = [gathered]
    live.publish(spark, root, [*records, new])
    return new
