"""The streaming jobs.  Each ``start_*`` function starts a query and returns it.

Stateless jobs (trusted rows, quarantine) append through file sinks or per-batch folders.
The newest row per location and the unmatched names are kept in Spark's state store.  Lines and
requests that were seen before are told by the job's own output (:mod:`epizone.streaming.seen`),
so repeats are dropped however late they come, and memory doesn't grow with the feed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone.functions.parsing import utc_hour
from epizone.operators import quality
from epizone.operators.dedupe import report_recency
from epizone.operators.joins import match_flag
from epizone.operators.requests import serve_requests
from epizone.plans.ingest import merge_newest
from epizone.plans.trusted import continent_summary, trusted_rows
from epizone.sources.versions import read_last_batch, write_batch
from epizone.streaming import seen

#: What tells case lines apart.
LINE_KEY = ("fetch_id", "row_no")

# How often a job runs: ``{"availableNow": True}`` processes what has arrived and stops
# (scheduled runs, tests); ``{"processingTime": "1 minute"}`` keeps running.
DEFAULT_TRIGGER = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


def start_trusted_rows(cases, indicators, trusted_path: str, checkpoint: str,
                       trigger: dict | None = None):
    """Clean and enrich case lines as files arrive; append to the partitioned trusted table.

    Run it within :func:`epizone.session.rows_unsorted`, or its tasks sort all their rows.
    """
    rows = trusted_rows(cases, indicators)
    return (_writer(rows, checkpoint, trigger=trigger).format("parquet").partitionBy("continent")
            .option("path", trusted_path).start())


def newest_per_location(cases: DataFrame) -> DataFrame:
    """Streaming state of the newest row per location (replaced only by a newer row)."""
    row = F.struct(*[F.col(c) for c in cases.columns])
    return (cases.groupBy("location").agg(F.max_by(row, report_recency()).alias("_row"))
            .select("_row.*"))


def start_latest_per_location(cases, table_path: str, checkpoint: str,
                              trigger: dict | None = None):
    """Keep the keyed table of the newest row per location; each batch writes a full version.

    A batch is merged into the version before it, so a batch that is run again gives the same.
    """
    def merge(df, bid):
        try:
            stored = read_last_batch(df.sparkSession, table_path, df.schema, before=bid)
        except (AnalysisException, LookupError):
            stored = None  # the first version
        write_batch(merge_newest(stored, df), table_path, bid)

    return _writer(cases, checkpoint, trigger=trigger).foreachBatch(merge).start()


def start_continent_totals_latest(cases, indicators, totals_path: str, checkpoint: str,
                                  trigger: dict | None = None):
    """Per-continent totals over the newest row per location, rewritten every batch."""
    state = newest_per_location(cases)

    def publish(df, bid):
        write_batch(continent_summary(trusted_rows(df, indicators)), totals_path, bid)

    return _writer(state, checkpoint, "complete", trigger).foreachBatch(publish).start()


def start_dedupe_reports(cases, out_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Pass each (fetch_id, row_no) the first time it is seen, however late a repeat comes."""
    def publish(df, bid):
        seen.write_by_day(seen.first_seen(df, out_path, bid, LINE_KEY, "fetched_at"), out_path, bid)

    return _writer(cases, checkpoint, trigger=trigger).foreachBatch(publish).start()


def start_fetch_counts_hourly(cases, counts_path: str, checkpoint: str,
                              trigger: dict | None = None):
    """Hourly distinct lines, files and locations by fetch time, late files in their hour.

    The lines counted so far are kept by day beside the counts, in ``<counts_path>-lines``.  A
    batch counts the days of its new lines again and takes all other hours from the version before.
    """
    lines_path = f"{counts_path}-lines"

    def publish(df, bid):
        lines = df.select(*LINE_KEY, "location", "fetched_at")
        seen.write_by_day(seen.first_seen(lines, lines_path, bid, LINE_KEY, "fetched_at"), lines_path, bid)
        new = seen.rows_by_day(df.sparkSession, lines_path, lines.schema)
        days = seen.days_of(new.where(F.col("batch") == bid))
        touched = new.where((F.col("batch") <= bid) & F.col("day").isin(days))
        start = utc_hour("fetched_at")
        counts = touched.groupBy(start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("lines"), F.countDistinct("fetch_id").alias("files"),
            F.countDistinct("location").alias("locations")).select(
            "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "lines", "files", "locations")
        try:
            before = read_last_batch(df.sparkSession, counts_path, counts.schema, before=bid)
            counts = counts.unionByName(before.where(~seen.utc_day("window_start").isin(days)))
        except (AnalysisException, LookupError):
            pass  # the first version
        write_batch(counts, counts_path, bid)

    return _writer(cases, checkpoint, trigger=trigger).foreachBatch(publish).start()


def start_quarantine_reports(cases, indicators, quarantine_path: str, passed_path: str,
                             checkpoint: str, trigger: dict | None = None):
    """Validate lines as they arrive: failing ones to the quarantine, the rest passed on."""
    def route(df, bid):
        passing, failing = quality.split_by_validation(df, indicators)
        write_batch(failing.select("fetch_id", "row_no", "location", "reason"),
                    quarantine_path, bid)
        write_batch(passing, passed_path, bid)

    return _writer(cases, checkpoint, trigger=trigger).foreachBatch(route).start()


def start_unmatched_locations(cases, indicators, out_path: str, checkpoint: str,
                              trigger: dict | None = None):
    """Per unmatched location text: lines, first and last fetch, and a likely spelling."""
    flagged = match_flag(cases.select("location", "fetched_at"), indicators, flag="_known")
    unmatched = flagged.where(~F.col("_known"))
    state = unmatched.groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))

    def publish(df, bid):
        spelled = quality.add_close_match(df, indicators)
        write_batch(spelled, out_path, bid)

    return _writer(state, checkpoint, "complete", trigger).foreachBatch(publish).start()


def start_serve_requests(requests, out_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Answer each request_id once, on its first delivery, also across restarts."""
    def publish(df, bid):
        new = seen.first_seen(df, out_path, bid, ("request_id",), "received_at")
        seen.write_by_day(serve_requests(new, keep=("day",)), out_path, bid)

    return _writer(requests, checkpoint, trigger=trigger).foreachBatch(publish).start()
