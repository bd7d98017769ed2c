"""Answers to report requests and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epizone.functions.requests import resolve_request


def resolve_requests(requests: DataFrame, keep=()) -> DataFrame:
    """Requests with their resolution: report, status, error and the resolved name.

    The ``keep`` columns of the requests follow.
    """
    r = requests.withColumn("_r", resolve_request("body", "event_table"))
    ok = F.col("_r.outcome") == "ok"
    return r.select(
        "request_id",
        F.when(ok, F.col("_r.name")).alias("report"),
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("_r.outcome")).alias("error"),
        F.col("_r.name").alias("name"),
        F.col("_r.name_is_text").alias("name_is_text"), *keep)


def serve_requests(requests: DataFrame, keep=()) -> DataFrame:
    """One answer per delivery: request_id, report, status and error, then the ``keep`` columns."""
    return resolve_requests(requests, keep).select("request_id", "report", "status", "error", *keep)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One delivery per request_id; redeliveries are copies."""
    return requests.dropDuplicates(["request_id"])


def data_age(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Per valid request: the newest case file fetched by then, and its age in whole seconds.

    Files and requests are put in order inside each hour; what came before an hour is
    carried over from one row per hour.  Before the first file both columns are NULL.
    """
    answered = distinct_requests(requests).withColumn(
        "_r", resolve_request("body", "event_table")).where("_r.outcome = 'ok'")
    files = cases.where(F.col("fetched_at").isNotNull()).groupBy("fetched_at").agg(
        F.max("fetch_id").alias("fetch_id"))
    events = answered.select(
        "request_id", F.col("_r.name").alias("report"), F.col("received_at").alias("at"),
        F.lit(True).alias("asks")).unionByName(
        files.select(F.col("fetched_at").alias("at"), F.lit(False).alias("asks"),
                     F.struct("fetched_at", "fetch_id").alias("file")), allowMissingColumns=True)
    events = events.withColumn("_hour", F.floor(F.unix_micros("at") / 3_600_000_000))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("_hour").agg(F.max("file").alias("_newest")).select(
        "_hour", F.max("_newest").over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_hour").orderBy("at", "asks").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    newest = events.withColumn("_inside", F.max("file").over(so_far)).where("asks").join(
        carried, "_hour", "left").withColumn("_file", F.coalesce("_inside", "_carried"))
    age = F.unix_micros("at") - F.unix_micros("_file.fetched_at")
    return newest.select("request_id", "report", F.col("at").alias("received_at"), "_file.fetch_id",
                         F.floor(age / 1_000_000).cast("long").alias("age_seconds"))


def outcome_summary(requests: DataFrame) -> DataFrame:
    """Distinct requests per (report, status, error)."""
    return (serve_requests(distinct_requests(requests))
            .groupBy("report", "status", "error").agg(F.count(F.lit(1)).alias("requests")))


def rejected_names(requests: DataFrame) -> DataFrame:
    """Invalid names as sent, with distinct requests; non-text names share a NULL row."""
    resolved = resolve_requests(distinct_requests(requests))
    return (resolved.where(F.col("error") == "invalid_table")
            .groupBy("name").agg(F.count(F.lit(1)).alias("requests")))
