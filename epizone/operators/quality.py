"""Validation of case report lines and of indicator batches.

Checks are column expressions evaluated in the same map stage as the scan; the
indicator table is joined by a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.parsing import parse_count, parse_report_date
from epizone.functions.text import folded_name
from epizone.operators.joins import checked_broadcast, match_flag

# Validation checks of a case report line, in the order they are applied.
CHECKS = ("bad_cases", "bad_date", "unknown_location")


def flag_checks(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add one boolean column per check: true when the line fails it."""
    flagged = match_flag(cases, indicators, on="location", flag="_known")
    return (flagged
            .withColumn("bad_cases", parse_count("total_cases").isNull())
            .withColumn("bad_date", parse_report_date("last_updated_date").isNull())
            .withColumn("unknown_location", ~F.col("_known"))
            .drop("_known"))


def first_failure(checks=CHECKS):
    """Name of the first failing check, NULL when all pass."""
    return F.coalesce(*[F.when(F.col(c), F.lit(c)) for c in checks])


def split_by_validation(cases: DataFrame, indicators: DataFrame):
    """(passing lines, failing lines with their reason) from one flagged relation."""
    flagged = flag_checks(cases, indicators).withColumn("reason", first_failure())
    passing = flagged.where(F.col("reason").isNull()).select(*cases.columns)
    failing = flagged.where(F.col("reason").isNotNull()).select(*cases.columns, "reason")
    return passing, failing


def quarantine(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Failing lines, repeats kept: fetch_id, row_no, location and the first failed check."""
    _, failing = split_by_validation(cases, indicators)
    return failing.select("fetch_id", "row_no", "location", "reason")


def validation_summary(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per check, the lines failing it (each check counted on its own) and the total lines."""
    flagged = flag_checks(cases, indicators)
    totals = flagged.agg(*[F.count(F.when(F.col(c), 1)).alias(c) for c in CHECKS],
                         F.count(F.lit(1)).alias("rows"))
    pairs = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return totals.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check_name, failing)", "rows")


def add_close_match(per_name: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add the stored location equal after trimming, NFC and lower-casing (smallest if several)."""
    stored = indicators.select("location").where(F.col("location").isNotNull())
    spellings = stored.select(F.col("location").alias("close_match"),
                              folded_name("location").alias("_folded"))
    candidates = per_name.withColumn("_folded", folded_name("location")).join(
        checked_broadcast(spellings), "_folded", "left")
    return (candidates.groupBy(*per_name.columns)
            .agg(F.min("close_match").alias("close_match")))


def unmatched_locations(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Location texts that equal no indicator location, with volume and a likely spelling.

    The lines are first reduced to one row per location text (map-side), so the anti-join
    and the normalisation only see distinct names.
    """
    per_name = cases.groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    stored = indicators.select("location").where(F.col("location").isNotNull())
    unmatched = per_name.join(checked_broadcast(stored), "location", "left_anti")
    return add_close_match(unmatched, indicators)


def continent_mismatches(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """Counts of (stored, reported) continent pairs among matched lines that disagree."""
    stored = indicators.select("location", F.col("continent").alias("stored_continent"))
    joined = cases.select("location", F.col("continent").alias("reported_continent")).join(
        checked_broadcast(stored), "location", "inner")
    disagree = joined.where(F.col("stored_continent").isNotNull()
                            & F.col("reported_continent").isNotNull()
                            & (F.col("stored_continent") != F.col("reported_continent")))
    return disagree.groupBy("stored_continent", "reported_continent").agg(
        F.count(F.lit(1)).alias("rows"))


def reconcile_rollups(cases: DataFrame, indicators: DataFrame, world: str = "World") -> DataFrame:
    """Per file and roll-up it lists: the published total beside the sum of its members' cases.

    Roll-ups are the world and every location named like a continent.  They are members of none,
    so nothing counts twice.  A location listed twice in a file counts by its first line.
    """
    placed = indicators.where(F.col("continent").isNotNull())
    rollups = placed.select(F.col("continent").alias("rollup")).union(
        indicators.sparkSession.createDataFrame([(world,)], "rollup string")).distinct()
    members = placed.join(rollups, F.col("location") == F.col("rollup"), "left_anti").select(
        "location", F.explode(F.array("continent", F.lit(world))).alias("rollup")).distinct()
    sizes = rollups.join(members, "rollup", "left").groupBy("rollup").agg(F.count("location").alias("members"))
    lines = cases.groupBy("fetch_id", "location").agg(
        F.min_by(parse_count("total_cases"), "row_no").alias("total_cases"))
    sums = lines.join(checked_broadcast(members), "location").groupBy("fetch_id", "rollup").agg(
        F.count("total_cases").alias("counted"), F.sum("total_cases").alias("summed"))
    published = lines.withColumnsRenamed({"location": "rollup", "total_cases": "published"}).join(
        checked_broadcast(sizes), "rollup")
    counted = F.coalesce("counted", F.lit(0))
    return published.join(sums, ["fetch_id", "rollup"], "left").select(
        "fetch_id", "rollup", "published", counted.alias("counted"),
        (F.col("members") - counted).alias("missing"), "summed",
        (F.col("published") - F.col("summed")).alias("difference"))


def iso_code_conflicts(cases: DataFrame) -> DataFrame:
    """Locations reported under two or more distinct publisher codes, with the sorted codes.

    Codes are made distinct per location first, so the list holds one entry per code.
    """
    pairs = cases.where(F.col("iso_code").isNotNull()).select("location", "iso_code").distinct()
    return (pairs.groupBy("location")
            .agg(F.count(F.lit(1)).alias("codes"),
                 F.sort_array(F.collect_list("iso_code")).alias("code_list"))
            .where(F.col("codes") >= 2))


def indicator_value_changes(updates: DataFrame, indicators: DataFrame) -> DataFrame:
    """Re-sent rows of stored locations whose figures differ from the stored row."""
    compared = ("continent",) + config.INDICATOR_COLUMNS
    stored = indicators.select("location", *[F.col(c).alias(f"_stored_{c}") for c in compared])
    joined = updates.join(checked_broadcast(stored), "location", "inner")
    differs = {c: ~F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in compared}
    changed = sum(F.when(d, 1).otherwise(0) for d in differs.values())
    first = F.coalesce(*[F.when(d, F.lit(c)) for c, d in differs.items()])
    return (joined.withColumn("changed", changed.cast("int"))
            .withColumn("first_changed", first)
            .where(F.col("changed") > 0)
            .select("batch_id", "row_no", "location", "changed", "first_changed"))


def rejected_indicator_rows(updates: DataFrame, indicators: DataFrame) -> DataFrame:
    """Rows a batch load does not store, with the reason.

    A location's stored row is its first by (batch_id, row_no), unless the indicator table
    already holds it.  The first occurrence per location is one small aggregate that is
    joined back, so a location sent many times never gathers in one window partition.
    """
    named = updates.where(F.col("location").isNotNull())
    firsts = named.groupBy("location").agg(F.min(F.struct("batch_id", "row_no")).alias("_first"))
    known = match_flag(named, indicators, on="location", flag="_stored")
    joined = known.join(firsts, "location", "left")
    reason = (F.when(F.col("_stored"), F.lit("already_stored"))
              .when(F.col("batch_id") > F.col("_first.batch_id"), F.lit("already_stored"))
              .when(F.col("row_no") > F.col("_first.row_no"), F.lit("repeated_in_batch")))
    # Rows without a location stay out of the joins, where they would share one key.
    unnamed = updates.where(F.col("location").isNull()).withColumn("reason", F.lit("null_location"))
    columns = ["batch_id", "row_no", "location", "reason"]
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *columns).union(unnamed.select(*columns))
