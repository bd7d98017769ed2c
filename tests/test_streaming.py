"""Streaming jobs stopped and resumed from their checkpoints end like the batch queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.parsing import utc_hour
from epizone.operators import dedupe, quality, requests
from epizone.plans.trusted import continent_summary, latest_trusted_rows, read_trusted, trusted_rows
from epizone.sources import tables, versions
from epizone.streaming import core, jobs, seen, queries as stream_queries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """sf0.001 case lines cut into ordered files; a late file and a repeated file follow."""
    tables_dir = f"{data_root}/sf0.001"
    cases = tables.read_case_reports(spark, tables_dir)
    ordered = cases.withColumn("_n", F.monotonically_increasing_id())
    root = tmp_path_factory.mktemp("feed")
    parts = ordered.withColumn("_part", (F.percent_rank().over(Window.orderBy("_n")) * 6)
                               .cast("int"))
    pieces = [parts.where(F.col("_part") == i).drop("_n", "_part") for i in range(7)]
    return tables_dir, cases, pieces, root


def _write(piece, folder, name):
    piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _run(start, stream, *args):
    core.run_to_end(start(stream, *args))


def _stream(spark, folder):
    return core.file_stream(spark, f"{folder}/*", config.CASE_REPORTS_SCHEMA, 2)


def _feed_in_two_runs(spark, pieces, folder, run):
    # First run sees three files, then the job stops; the rest arrive, including a repeat
    # of an early file and the first file again as a late arrival.
    for i, piece in enumerate(pieces[:3]):
        _write(piece, folder, f"f{i:02d}")
    run()
    for i, piece in enumerate(pieces[3:], start=3):
        _write(piece, folder, f"f{i:02d}")
    _write(pieces[1], folder, "f90-repeat")
    run()


def test_trusted_rows_resume(spark, feed, tmp_path):
    tables_dir, cases, pieces, _ = feed
    dims = tables.read_country_indicators(spark, tables_dir)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed_in_two_runs(spark, pieces, src,
                      lambda: _run(jobs.start_trusted_rows, _stream(spark, src), dims, out, ck))
    expected = trusted_rows(cases.unionByName(pieces[1]), dims)
    assert_same_rows([tuple(r) for r in read_trusted(spark, out).collect()],
                     [tuple(r) for r in expected.collect()], "trusted")


def test_latest_and_totals_resume(spark, feed, tmp_path):
    tables_dir, cases, pieces, _ = feed
    dims = tables.read_country_indicators(spark, tables_dir)
    src = str(tmp_path / "src")
    latest, ck1 = str(tmp_path / "latest"), str(tmp_path / "ck1")
    totals, ck2 = str(tmp_path / "totals"), str(tmp_path / "ck2")

    def run():
        _run(jobs.start_latest_per_location, _stream(spark, src), latest, ck1)
        _run(jobs.start_continent_totals_latest, _stream(spark, src), dims, totals, ck2)

    _feed_in_two_runs(spark, pieces, src, run)
    got = versions.read_last_batch(spark, latest, config.CASE_REPORTS_SCHEMA)
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in dedupe.latest_per_key(cases).collect()], "latest")
    got_totals = versions.read_last_batch(spark, totals, stream_queries.TOTALS_SCHEMA)
    expected = continent_summary(latest_trusted_rows(cases, dims))
    assert_same_rows([tuple(r) for r in got_totals.collect()],
                     [tuple(r) for r in expected.collect()], "totals")


def test_dedupe_quarantine_unmatched_resume(spark, feed, tmp_path):
    tables_dir, cases, pieces, _ = feed
    dims = tables.read_country_indicators(spark, tables_dir)
    src = str(tmp_path / "src")
    paths = {k: str(tmp_path / k) for k in ("dedupe", "ck1", "quar", "pass", "ck2", "unm", "ck3")}

    def run():
        _run(jobs.start_dedupe_reports, _stream(spark, src), paths["dedupe"], paths["ck1"])
        _run(jobs.start_quarantine_reports, _stream(spark, src), dims, paths["quar"],
             paths["pass"], paths["ck2"])
        _run(jobs.start_unmatched_locations, _stream(spark, src), dims, paths["unm"], paths["ck3"])

    _feed_in_two_runs(spark, pieces, src, run)
    got = versions.read_all_batches(spark, paths["dedupe"], config.CASE_REPORTS_SCHEMA)
    assert_same_rows([tuple(r) for r in got.collect()],
                     [tuple(r) for r in dedupe.dedupe_lines(cases).collect()], "dedupe")
    fed = cases.unionByName(pieces[1])
    got_q = versions.read_all_batches(spark, paths["quar"], stream_queries.QUARANTINE_SCHEMA)
    assert_same_rows([tuple(r) for r in got_q.collect()],
                     [tuple(r) for r in quality.quarantine(fed, dims).collect()], "quarantine")
    got_u = versions.read_last_batch(spark, paths["unm"], stream_queries.UNMATCHED_SCHEMA)
    assert_same_rows([tuple(r) for r in got_u.collect()],
                     [tuple(r) for r in quality.unmatched_locations(fed, dims).collect()],
                     "unmatched")


def test_hourly_counts_resume(spark, feed, tmp_path):
    _, cases, pieces, _ = feed
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _feed_in_two_runs(spark, pieces, src,
                      lambda: _run(jobs.start_fetch_counts_hourly, _stream(spark, src), out, ck))
    got = versions.read_last_batch(spark, out, stream_queries.HOURLY_SCHEMA)
    hour = utc_hour("fetched_at")
    expected = cases.groupBy(hour.alias("window_start")).agg(
        F.countDistinct("fetch_id", "row_no").alias("lines"),
        F.countDistinct("fetch_id").alias("files"),
        F.countDistinct("location").alias("locations"))
    expected = expected.select("window_start",
                               (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                               "lines", "files", "locations")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()],
                     "hourly")


def _five_files(df, folder):
    """The rows of ``df`` in stored order as five files; yields after the second and the last."""
    numbered = df.withColumn("_n", F.monotonically_increasing_id())
    part = F.ntile(5).over(Window.orderBy("_n"))
    for i in range(1, 6):
        _write(numbered.withColumn("_part", part).where(F.col("_part") == i).drop("_n", "_part"),
               folder, f"f{i}")
        if i in (2, 5):
            yield i


def test_requests_in_stored_order_are_all_answered_once(spark, data_root, tmp_path):
    reqs = tables.read_report_requests(spark, f"{data_root}/odd")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in _five_files(reqs, src):
        core.run_to_end(jobs.start_serve_requests(
            core.file_stream(spark, f"{src}/*", config.REPORT_REQUESTS_SCHEMA, 1), out, ck))
    got = versions.read_all_batches(spark, out, stream_queries.ANSWER_SCHEMA)
    expected = requests.serve_requests(requests.distinct_requests(reqs))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()],
                     "answers")


def test_late_lines_count_in_their_hour(spark, data_root, tmp_path):
    cases = tables.read_case_reports(spark, f"{data_root}/odd")
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in _five_files(cases, src):
        core.run_to_end(jobs.start_fetch_counts_hourly(
            core.file_stream(spark, f"{src}/*", config.CASE_REPORTS_SCHEMA, 1), out, ck))
    got = versions.read_last_batch(spark, out, stream_queries.HOURLY_SCHEMA)
    lines = cases.select(utc_hour("fetched_at"), "fetch_id", "row_no").distinct().count()
    assert got.agg(F.sum("lines")).first()[0] == lines


def test_a_repeated_batch_reads_only_its_days_and_writes_the_same(spark, tmp_path):
    out, schema = str(tmp_path / "out"), "fetch_id long, row_no long, fetched_at timestamp"

    def batch(number, *lines):
        rows = [(i, 1, dt.datetime(2024, 1, day, 12)) for i, day in lines]
        new = seen.first_seen(spark.createDataFrame(rows, schema), out, number, jobs.LINE_KEY, "fetched_at")
        plan = new._jdf.queryExecution().executedPlan().toString()
        seen.write_by_day(new, out, number)
        got = seen.rows_by_day(spark, out, new.drop("day").schema).where(F.col("batch") == number)
        return sorted(r.fetch_id for r in got.collect()), plan

    assert batch(0, (1, 1), (1, 1), (2, 2))[0] == [1, 2]
    for _ in range(2):
        got, plan = batch(1, (2, 2), (3, 2), (4, 3))
        assert got == [3, 4] and "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1]
    assert batch(2, (1, 1), (4, 3))[0] == []
