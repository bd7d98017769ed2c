"""Named streaming queries over a folder of input tables.

Each function streams ``case_reports`` (or ``report_requests``) from the folder in stored
order, runs the job until everything available is processed, and returns the final
content of its output.  Outputs and checkpoints go to fresh folders under the session's
shared working folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from epizone import config
from epizone.plans.trusted import read_trusted
from epizone.session import fresh_dir, rows_unsorted, table_path
from epizone.sources import tables, versions
from epizone.streaming import core, jobs

LATEST_SCHEMA = config.CASE_REPORTS_SCHEMA
TOTALS_SCHEMA = config.schema_of(
    "continent string, total_cases double, total_deaths double, avg_cases_per_thousand double")
HOURLY_SCHEMA = config.schema_of(
    "window_start timestamp, window_end timestamp, lines bigint, files bigint, locations bigint")
QUARANTINE_SCHEMA = config.schema_of("fetch_id bigint, row_no bigint, location string, reason string")
UNMATCHED_SCHEMA = config.schema_of(
    "location string, reports bigint, first_fetched_at timestamp, last_fetched_at timestamp, "
    "close_match string")
ANSWER_SCHEMA = config.schema_of("request_id bigint, report string, status int, error string")


def _last(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest version written by a job, or no rows when it has written none."""
    try:
        return versions.read_last_batch(spark, path, schema)
    except (AnalysisException, LookupError):
        return spark.createDataFrame([], schema)


def _all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every micro-batch folder written by a job, or no rows when it has written none."""
    try:
        return versions.read_all_batches(spark, path, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _cases(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return core.file_stream(spark, table_path(tables_dir, "case_reports"),
                            config.CASE_REPORTS_SCHEMA, max_files)


def stream_trusted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows appended by the streaming raw-to-trusted job."""
    out, ck = fresh_dir(spark, "stream-trusted"), fresh_dir(spark, "ck-trusted")
    with rows_unsorted(spark):
        core.run_to_end(jobs.start_trusted_rows(
            _cases(spark, tables_dir), tables.read_country_indicators(spark, tables_dir), out, ck))
    return read_trusted(spark, out)


def stream_latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table of the newest report per location after the whole stream."""
    out, ck = fresh_dir(spark, "stream-latest"), fresh_dir(spark, "ck-latest")
    core.run_to_end(jobs.start_latest_per_location(_cases(spark, tables_dir), out, ck))
    return _last(spark, out, LATEST_SCHEMA)


def stream_continent_totals_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-continent totals over the newest report per location after the whole stream."""
    out, ck = fresh_dir(spark, "stream-totals"), fresh_dir(spark, "ck-totals")
    core.run_to_end(jobs.start_continent_totals_latest(
        _cases(spark, tables_dir), tables.read_country_indicators(spark, tables_dir), out, ck))
    return _last(spark, out, TOTALS_SCHEMA)


def stream_dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines passed on by the streaming de-duplication, one per (fetch_id, row_no)."""
    out, ck = fresh_dir(spark, "stream-dedupe"), fresh_dir(spark, "ck-dedupe")
    core.run_to_end(jobs.start_dedupe_reports(_cases(spark, tables_dir), out, ck))
    return _all(spark, out, config.CASE_REPORTS_SCHEMA)


def stream_fetch_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of lines, files and locations after the whole stream."""
    out, ck = fresh_dir(spark, "stream-hourly"), fresh_dir(spark, "ck-hourly")
    core.run_to_end(jobs.start_fetch_counts_hourly(_cases(spark, tables_dir), out, ck))
    return _last(spark, out, HOURLY_SCHEMA)


def stream_quarantine_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine filled by the streaming validation job."""
    quarantine, passed = fresh_dir(spark, "stream-quarantine"), fresh_dir(spark, "stream-passed")
    ck = fresh_dir(spark, "ck-quarantine")
    core.run_to_end(jobs.start_quarantine_reports(
        _cases(spark, tables_dir), tables.read_country_indicators(spark, tables_dir),
        quarantine, passed, ck))
    return _all(spark, quarantine, QUARANTINE_SCHEMA)


def stream_unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched location texts tracked by the streaming job."""
    out, ck = fresh_dir(spark, "stream-unmatched"), fresh_dir(spark, "ck-unmatched")
    core.run_to_end(jobs.start_unmatched_locations(
        _cases(spark, tables_dir), tables.read_country_indicators(spark, tables_dir), out, ck))
    return _last(spark, out, UNMATCHED_SCHEMA)


def stream_serve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per distinct request_id from the streaming request job."""
    out, ck = fresh_dir(spark, "stream-answers"), fresh_dir(spark, "ck-answers")
    requests = core.file_stream(spark, table_path(tables_dir, "report_requests"),
                                config.REPORT_REQUESTS_SCHEMA)
    core.run_to_end(jobs.start_serve_requests(requests, out, ck))
    return _all(spark, out, ANSWER_SCHEMA)
