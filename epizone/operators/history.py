"""Per-location and per-file profiles of the case feed, and ordered checks over time.

The feed is skewed: one location can hold a large share of all lines.  Aggregates here
combine map-side, and the two ordered checks (late figures, falling cumulative counts)
never put a whole location into one window partition.  They split each location's
timeline into fixed time buckets: rows are ordered inside (location, bucket) partitions,
and what precedes a bucket comes from a small per-bucket aggregate, ordered per location
over buckets only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epizone.functions.parsing import parse_count, parse_report_date, per_capita_rate
from epizone.operators.dedupe import pick_per_key, report_recency
from epizone.operators.joins import checked_broadcast

# Width, in seconds, of the time buckets that split a location's timeline.
BUCKET_SECONDS = 3600
# Lines that one task groups at a time, on average.
ROWS_PER_TASK = 500_000


def _bucket(ts: str = "fetched_at", seconds: int = BUCKET_SECONDS):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def distinct_lines(cases: DataFrame, *values) -> DataFrame:
    """One row per line (fetch_id, row_no) with its location, fetch time and ``values``.

    Lines sharing a key are copies, so a plain ``distinct`` over the projected columns
    keeps one per key; it is a hash aggregate on the keys, combined map-side.
    """
    return cases.select("fetch_id", "row_no", "location", "fetched_at", *values).distinct()


def reports_per_location(cases: DataFrame) -> DataFrame:
    """Lines per location text and their share of all lines."""
    total = cases.count()
    return (cases.groupBy("location").agg(F.count(F.lit(1)).alias("reports"))
            .withColumn("share", F.col("reports") / F.lit(float(total))))


def location_history(cases: DataFrame) -> DataFrame:
    """Per location: files, distinct lines, fetch span, report-date span and largest count.

    Two-level aggregate: first per (location, fetch_id), which splits a busy location
    over its files, then per location.
    """
    parsed = cases.select("location", "fetch_id", "row_no", "fetched_at",
                          parse_report_date("last_updated_date").alias("d"),
                          parse_count("total_cases").alias("c"))
    per_file = parsed.groupBy("location", "fetch_id").agg(
        F.countDistinct("row_no").alias("lines"),
        F.min("fetched_at").alias("f0"), F.max("fetched_at").alias("f1"),
        F.min("d").alias("d0"), F.max("d").alias("d1"), F.max("c").alias("c1"))
    return per_file.groupBy("location").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").alias("lines"),
        F.min("f0").alias("first_fetched_at"), F.max("f1").alias("last_fetched_at"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"),
        F.max("c1").alias("max_total_cases"))


def fetch_profile(cases: DataFrame) -> DataFrame:
    """Per fetched file: fetch time, lines, times loaded, locations and twice-listed lines."""
    # Whole files are dealt out to as many tasks as the feed needs, so no task's groups grow with it.
    lines = cases.select("fetch_id", "row_no", "location", "fetched_at")
    dealt = lines.repartition(lines.count() // ROWS_PER_TASK + 1, "fetch_id")
    # Copies of a line share every value, so grouping on them all keeps one row per line.
    per_line = dealt.groupBy("fetch_id", "row_no", "location", "fetched_at").agg(
        F.count(F.lit(1)).alias("n"))
    per_name = per_line.groupBy("fetch_id", "location").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("n"))
    per_file = per_name.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.sum("lines").alias("lines"),
        F.sum("n").alias("_rows"),
        F.count("location").alias("locations"))
    return per_file.select(
        "fetch_id", "fetched_at", "lines",
        F.expr("_rows div lines").alias("copies"),
        "locations",
        (F.col("lines") - F.col("locations")).alias("twice_listed"))


def dimension_profile(indicators: DataFrame, cols) -> DataFrame:
    """Per numeric column: present and missing values, minimum, maximum and mean."""
    long = indicators.unpivot([], list(cols), "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        (F.count(F.lit(1)) - F.count("value")).alias("nulls"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def late_reports(cases: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Lines whose report date is older than a date fetched strictly earlier for the location.

    newest_before = greatest date among the location's lines with a smaller fetch time:
    the greatest of (a) the running maximum over earlier buckets and (b) the running
    maximum inside the line's own bucket over strictly earlier fetch times.
    """
    lines = distinct_lines(cases, parse_report_date("last_updated_date").alias("report_date"))
    dated = lines.where(F.col("report_date").isNotNull()).withColumn(
        "_bucket", _bucket("fetched_at", bucket_seconds)).withColumn(
        "_t", F.unix_micros("fetched_at"))
    per_bucket = dated.groupBy("location", "_bucket").agg(F.max("report_date").alias("_bmax"))
    over_buckets = Window.partitionBy("location").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before_bucket = per_bucket.withColumn("_prior", F.max("_bmax").over(over_buckets)).drop("_bmax")
    in_bucket = Window.partitionBy("location", "_bucket").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1)
    within = dated.withColumn("_inside", F.max("report_date").over(in_bucket))
    joined = within.join(before_bucket, ["location", "_bucket"], "left")
    newest = F.greatest(F.col("_inside"), F.col("_prior"))
    return (joined.withColumn("newest_before", newest)
            .where(F.col("report_date") < F.col("newest_before"))
            .select("fetch_id", "row_no", "location", "fetched_at", "report_date",
                    "newest_before"))


def cumulative_regressions(cases: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Lines whose cumulative count is below the location's previous line (by fetch order).

    The previous line is the one before it inside its bucket, or for a bucket's first line
    the last line of the nearest earlier non-empty bucket of the location.
    """
    lines = distinct_lines(cases, parse_count("total_cases").alias("total_cases"))
    counted = lines.where(F.col("total_cases").isNotNull()).withColumn(
        "_bucket", _bucket("fetched_at", bucket_seconds))
    order = ["fetched_at", "fetch_id", "row_no"]
    in_bucket = Window.partitionBy("location", "_bucket").orderBy(*order)
    within = counted.withColumn("_prev", F.lag("total_cases").over(in_bucket))
    last_of_bucket = counted.groupBy("location", "_bucket").agg(
        F.max_by("total_cases", F.struct(*order)).alias("_last"))
    over_buckets = Window.partitionBy("location").orderBy("_bucket")
    carried = last_of_bucket.withColumn("_carry", F.lag("_last").over(over_buckets)).drop("_last")
    joined = within.join(carried, ["location", "_bucket"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (joined.withColumn("previous_cases", previous)
            .where(F.col("total_cases") < F.col("previous_cases"))
            .select("fetch_id", "row_no", "location", "fetched_at", "total_cases",
                    "previous_cases",
                    (F.col("previous_cases") - F.col("total_cases")).alias("decrease")))


def newest_per_location_day(cases: DataFrame, *columns: str) -> DataFrame:
    """Per (location, valid report date): the newest line's ``columns``.

    Newest means later fetch, then greater fetch id, then earlier line, so a re-sent or
    corrected file replaces the figures it repeats.  The pick is keyed by (location,
    date), which splits a busy location across its dates, and combines map-side.
    """
    dated = cases.select("fetch_id", "row_no", "fetched_at", "location", *columns,
                         parse_report_date("last_updated_date").alias("report_date"))
    dated = dated.where(F.col("report_date").isNotNull())
    return pick_per_key(dated, ["location", "report_date"], report_recency(), newest=True)


def daily_case_series(cases: DataFrame) -> DataFrame:
    """Per location and calendar day, without gaps: cases, their increase and its 7-day mean.

    A day without a row of its own (``reported`` false) keeps the count of the day before.
    The windows order one row per day, so a busy location is no longer than its time span.
    """
    counted = cases.select(
        "fetch_id", "row_no", "fetched_at", "location",
        parse_report_date("last_updated_date").alias("day"),
        parse_count("total_cases").alias("total_cases")).where(
        F.col("day").isNotNull() & F.col("total_cases").isNotNull())
    newest = pick_per_key(counted, ["location", "day"], report_recency(), newest=True)
    by_day = Window.partitionBy("location").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    filled = newest.withColumn("_until", until).select(
        "location", F.explode(F.sequence("day", "_until")).alias("_at"), "day", "total_cases"
    ).select("location", F.col("_at").alias("day"), (F.col("_at") == F.col("day")).alias("reported"),
             "total_cases")
    week = by_day.rowsBetween(-6, 0)
    return filled.withColumn(
        "new_cases", F.col("total_cases") - F.lag("total_cases").over(by_day)).withColumn(
        "mean_new_cases", F.when(F.count("new_cases").over(week) == 7, F.avg("new_cases").over(week)))


def cases_per_thousand_history(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per matched location and report date: cumulative cases and cases per thousand.

    Figures come from the location's newest line for that date; the population is the
    indicator table's, and a zero or missing population gives a NULL rate.
    """
    newest = newest_per_location_day(cases, "total_cases").withColumn(
        "total_cases", parse_count("total_cases"))
    dims = indicators.select("location", "continent", "population")
    joined = newest.join(checked_broadcast(dims), "location", "inner")
    return joined.select("location", "continent", "report_date", "total_cases",
                         per_capita_rate("total_cases", "population").alias("cases_per_thousand"))


def daily_new_cases(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per continent and report date: the daily new cases and deaths of its locations.

    A location's figures for a date are taken from its newest line for that date (later
    fetch, then greater fetch id, then earlier line), so a re-sent or corrected file
    replaces rather than adds.  Lines without a valid report date are left out; locations
    without an indicator row count under a NULL continent.  The newest-line pick is keyed
    by (location, date), which splits a busy location across its dates.
    """
    newest = newest_per_location_day(cases, "new_cases", "new_deaths")
    dims = indicators.select("location", "continent")
    joined = newest.join(checked_broadcast(dims), "location", "left")
    return joined.groupBy("continent", "report_date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"))


def stale_locations(cases: DataFrame, indicators: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Matched locations whose newest report date lags the feed's newest fetch day.

    lag_days = (UTC date of the newest fetch in the whole feed) - (the location's newest
    valid report date).  Locations with a lag above ``max_lag_days`` are returned, with
    their line count and newest fetch time; a location with no valid date at all has a
    NULL report date and is returned too.  The feed's newest fetch is one scalar.
    """
    newest_micros = cases.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    if newest_micros is None:
        return cases.sparkSession.createDataFrame(
            [], "location string, last_report_date date, last_fetched_at timestamp, "
                "reports bigint, lag_days int")
    feed_day = F.date_from_unix_date(F.lit(newest_micros // 86_400_000_000).cast("int"))
    per_name = cases.groupBy("location").agg(
        F.max(parse_report_date("last_updated_date")).alias("last_report_date"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("reports"))
    stored = indicators.select("location").where(F.col("location").isNotNull())
    matched = per_name.join(checked_broadcast(stored), "location", "left_semi")
    return (matched.withColumn("lag_days", F.datediff(feed_day, F.col("last_report_date")))
            .where(F.col("lag_days").isNull() | (F.col("lag_days") > max_lag_days)))
