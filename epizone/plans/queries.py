"""Named queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` with declared schemas, and returns a DataFrame.  Queries
that write (pipelines, sinks, catalog tables) put their output in a fresh folder under the
session's shared working folder (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.records import json_records
from epizone.operators import (
    cluster_counts, clustering, expected, forecast, history, indicators, quality, reports)
from epizone.operators import dedupe as dedupe_ops
from epizone.operators import requests as requests_ops
from epizone.operators.dedupe import dedupe_lines, latest_per_key
from epizone.operators.joins import enrich_left_join
from epizone.operators.joins import insert_if_absent as insert_absent_rows
from epizone.plans import changes, incremental, refresh
from epizone.plans import refined as refined_plan
from epizone.plans import trusted as trusted_plan
from epizone.session import fresh_dir, table_path
from epizone.sources import catalog, files, tables


# ---------------------------------------------------------------- shared inputs

def trusted_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows of every case report line (lazy; columns are pruned by each query)."""
    return trusted_plan.trusted_rows(tables.read_case_reports(spark, tables_dir),
                                     tables.read_country_indicators(spark, tables_dir))


def latest_trusted_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows of the newest report of each location, with the columns reports read."""
    return trusted_plan.latest_trusted_rows(tables.read_case_reports(spark, tables_dir),
                                            tables.read_country_indicators(spark, tables_dir),
                                            trusted_plan.REPORT_FACT_COLUMNS)


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# ---------------------------------------------------------------- trusted-zone reports

def trusted_continent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of cases and deaths and the mean rate per continent over all trusted rows.

    The summary is written as Parquet (replacing any previous one) and read back.
    """
    path = fresh_dir(spark, "trusted-summary")
    files.parquet_sink(trusted_plan.continent_summary(trusted_input(spark, tables_dir)), path)
    return spark.read.schema(trusted_plan.SUMMARY_SCHEMA).parquet(path)


def continent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows per non-NULL continent, largest first."""
    return reports.group_counts(trusted_input(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and mean and maximum of cases, deaths, population and the rate."""
    return reports.numeric_summary(trusted_input(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten trusted rows with the most cases."""
    return reports.top_k(trusted_input(spark, tables_dir),
                         tie_break=("location", "fetch_id", "row_no"))


def correlation_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent, correlation of the indicators with cases per thousand."""
    return reports.group_correlations(trusted_input(spark, tables_dir))


def hdi_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows in four development-index bands with count, mean rate and deaths."""
    return reports.band_summary(trusted_input(spark, tables_dir))


def report_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refined report: the trusted rows it reads and the newest fetch time among them."""
    return reports.report_freshness(trusted_input(spark, tables_dir))


def approx_locations_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct location texts per continent over all trusted rows."""
    return reports.approx_distinct_per_group(trusted_input(spark, tables_dir))


# ---------------------------------------------------------------- clustering

CLUSTERS_DDL = ("location string, continent string, cluster int, human_development_index double, "
                "gdp_per_capita double, cases_per_thousand double")
CLUSTER_SUMMARY_DDL = ("cluster int, countries bigint, avg_hdi double, avg_gdp double, "
                       "avg_density double, avg_cases_per_thousand double")
CENTRES_DDL = "cluster int, hdi_scaled double, gdp_scaled double, density_scaled double, rows bigint"


def _fit(rows: DataFrame):
    return clustering.kmeans_fit(clustering.valid_cluster_rows(rows))


def clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means segments of the valid trusted rows."""
    fit = _fit(trusted_input(spark, tables_dir))
    return clustering.clusters_report(fit.assigned) if fit else _empty(spark, CLUSTERS_DDL)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: row count and mean unscaled indicators and rate."""
    fit = _fit(trusted_input(spark, tables_dir))
    return clustering.cluster_summary(fit.assigned) if fit else _empty(spark, CLUSTER_SUMMARY_DDL)


def cluster_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of the fitted segmentation in scaled space, with their row counts."""
    fit = _fit(trusted_input(spark, tables_dir))
    return clustering.cluster_centres(fit.assigned) if fit else _empty(spark, CENTRES_DDL)


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid trusted row, the three indicators divided by their sample deviations."""
    valid = clustering.valid_cluster_rows(trusted_input(spark, tables_dir))
    scales = clustering.feature_scales(valid)
    return clustering.scale_features(valid, scales).select(
        "location", "hdi_scaled", "gdp_scaled", "density_scaled")


def cluster_count_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well one to ten k-means clusters fit the trusted rows."""
    return cluster_counts.cluster_costs(trusted_input(spark, tables_dir))


# ---------------------------------------------------------------- latest report per location

def latest_report_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest report line of each location, all columns as fetched."""
    return latest_per_key(tables.read_case_reports(spark, tables_dir), "location")


def continent_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent totals over the newest report of each location."""
    return trusted_plan.continent_summary(latest_trusted_input(spark, tables_dir))


def continent_stats_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting locations per continent, each counted once."""
    return reports.group_counts(latest_trusted_input(spark, tables_dir))


def numeric_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary over the newest report of each location."""
    return reports.numeric_summary(latest_trusted_input(spark, tables_dir))


def top_countries_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most cases in their newest report."""
    return reports.top_k(latest_trusted_input(spark, tables_dir), tie_break=("location",))


def correlation_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent correlations over the newest report of each location."""
    return reports.group_correlations(latest_trusted_input(spark, tables_dir))


def hdi_analysis_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development-index bands over the newest report of each location."""
    return reports.band_summary(latest_trusted_input(spark, tables_dir))


def clusters_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means segments of locations, one newest report each."""
    fit = _fit(latest_trusted_input(spark, tables_dir))
    return clustering.clusters_report(fit.assigned) if fit else _empty(spark, CLUSTERS_DDL)


def cluster_summary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster of the location segmentation: count and mean indicators."""
    fit = _fit(latest_trusted_input(spark, tables_dir))
    return clustering.cluster_summary(fit.assigned) if fit else _empty(spark, CLUSTER_SUMMARY_DDL)


def top_countries_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each continent, the ten locations with the most cases, ranked."""
    ranked = reports.top_k_per_group(latest_trusted_input(spark, tables_dir))
    return ranked.select("continent", F.col("rank").cast("int").alias("rank"), "location",
                         "total_cases", "cases_per_thousand")


def hdi_band_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations per continent and development-index band, with the mean rate."""
    return reports.band_by_group(latest_trusted_input(spark, tables_dir))


def expected_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's newest rate beside the one that its repaired indicators suggest."""
    repaired = indicators.restore_decimal_points(tables.read_country_indicators(spark, tables_dir))
    rows = latest_trusted_input(spark, tables_dir).drop(*config.CLUSTER_FEATURES)
    return expected.expected_rates(enrich_left_join(
        rows, repaired.select("location", *config.CLUSTER_FEATURES)))


# ---------------------------------------------------------------- indicator loads

def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming indicator rows whose location is not stored yet."""
    return insert_absent_rows(tables.read_indicator_updates(spark, tables_dir),
                              tables.read_country_indicators(spark, tables_dir))


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator row per location: the first sent, by batch then line."""
    return dedupe_ops.dedupe_first_wins(tables.read_indicator_updates(spark, tables_dir))


def dedupe_repeated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One case report line per (fetch_id, row_no)."""
    return dedupe_lines(tables.read_case_reports(spark, tables_dir))


# ---------------------------------------------------------------- validation and profiles

def quarantine_bad_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case lines failing validation, each with the first check it fails.

    The failing lines are written to a quarantine table and the passing lines go on to a
    trusted load; the quarantine is returned as read back.
    """
    quarantine_path = fresh_dir(spark, "quarantine")
    trusted_plan.validate_and_load(
        files.spread_small_input(tables.read_case_reports(spark, tables_dir)),
        tables.read_country_indicators(spark, tables_dir),
        quarantine_path, fresh_dir(spark, "trusted-validated"))
    return spark.read.schema(trusted_plan.QUARANTINE_SCHEMA).parquet(quarantine_path)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing each validation check, and the total lines."""
    return quality.validation_summary(tables.read_case_reports(spark, tables_dir),
                                      tables.read_country_indicators(spark, tables_dir))


def unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report location texts matching no indicator location, with a likely stored spelling."""
    return quality.unmatched_locations(tables.read_case_reports(spark, tables_dir),
                                       tables.read_country_indicators(spark, tables_dir))


def continent_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched lines whose publisher continent disagrees with the indicator table's."""
    return quality.continent_mismatches(tables.read_case_reports(spark, tables_dir),
                                        tables.read_country_indicators(spark, tables_dir))


def reconcile_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals published for the world and the continents beside the sums of their locations."""
    return quality.reconcile_rollups(tables.read_case_reports(spark, tables_dir),
                                     tables.read_country_indicators(spark, tables_dir))


def iso_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations reported under more than one publisher code."""
    return quality.iso_code_conflicts(tables.read_case_reports(spark, tables_dir))


def indicator_value_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent indicator rows whose figures differ from the stored row."""
    return quality.indicator_value_changes(tables.read_indicator_updates(spark, tables_dir),
                                           tables.read_country_indicators(spark, tables_dir))


def rejected_indicator_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows a batch load does not store, with the reason.

    The rows are written to a quarantine table and returned as read back.
    """
    path = fresh_dir(spark, "indicator-quarantine")
    rejected = quality.rejected_indicator_rows(tables.read_indicator_updates(spark, tables_dir),
                                               tables.read_country_indicators(spark, tables_dir))
    files.parquet_sink(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def reports_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume per location text and its share of the feed."""
    return history.reports_per_location(tables.read_case_reports(spark, tables_dir))


def location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: span and volume of its reports and its largest cumulative count."""
    return history.location_history(tables.read_case_reports(spark, tables_dir))


def fetch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched file: time, lines, times loaded and locations listed."""
    return history.fetch_profile(tables.read_case_reports(spark, tables_dir))


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric indicator column: present values, minimum, maximum and mean."""
    return history.dimension_profile(tables.read_country_indicators(spark, tables_dir),
                                     config.INDICATOR_COLUMNS)


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose figures are older than figures fetched earlier for the location."""
    return history.late_reports(tables.read_case_reports(spark, tables_dir))


def cumulative_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative case counts that fall between consecutive reports of a location."""
    return history.cumulative_regressions(tables.read_case_reports(spark, tables_dir))


def daily_new_cases_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new cases and deaths per continent, from each location's newest line per date."""
    return history.daily_new_cases(tables.read_case_reports(spark, tables_dir),
                                   tables.read_country_indicators(spark, tables_dir))


def cases_per_thousand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series of cumulative cases and cases per thousand for each matched location."""
    return history.cases_per_thousand_history(tables.read_case_reports(spark, tables_dir),
                                              tables.read_country_indicators(spark, tables_dir))


def daily_case_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily cases per location, with daily increases and their seven-day mean."""
    return history.daily_case_series(tables.read_case_reports(spark, tables_dir))


def case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's cumulative cases one to four weeks ahead, with the error to expect."""
    return forecast.forecast_cases(daily_case_series(spark, tables_dir))


def repair_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table with lost decimal points restored, written beside the stored one."""
    repaired = indicators.restore_decimal_points(tables.read_country_indicators(spark, tables_dir))
    path = fresh_dir(spark, "repaired-indicators")
    files.parquet_sink(repaired, path)
    return spark.read.schema(repaired.schema).parquet(path)


def indicator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each location's indicators across load batches, as written."""
    versions = indicators.indicator_history(tables.read_country_indicators(spark, tables_dir),
                                            tables.read_indicator_updates(spark, tables_dir))
    path = fresh_dir(spark, "indicator-history")
    files.parquet_sink(versions, path)
    return spark.read.schema(versions.schema).parquet(path)


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched locations whose newest report date is over a week behind the feed."""
    return history.stale_locations(tables.read_case_reports(spark, tables_dir),
                                   tables.read_country_indicators(spark, tables_dir))


# ---------------------------------------------------------------- report requests

def serve_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An answer for every delivered request."""
    return requests_ops.serve_requests(tables.read_report_requests(spark, tables_dir))


def data_age_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the newest fetched case data was when each valid request came."""
    return requests_ops.data_age(tables.read_report_requests(spark, tables_dir),
                                 tables.read_case_reports(spark, tables_dir))


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per outcome."""
    return requests_ops.outcome_summary(tables.read_report_requests(spark, tables_dir))


def rejected_request_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid report names requested, with how often each was asked for."""
    return requests_ops.rejected_names(tables.read_report_requests(spark, tables_dir))


# ---------------------------------------------------------------- pipelines and sinks

def _build_trusted(spark: SparkSession, tables_dir: str, latest_only: bool = False):
    return trusted_plan.build_trusted(
        spark, table_path(tables_dir, "case_reports"), table_path(tables_dir, "country_indicators"),
        fresh_dir(spark, "trusted"), fresh_dir(spark, "trusted-summary"),
        source_format="parquet", latest_only=latest_only)


def build_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw to trusted: write the continent-partitioned trusted table and its summary."""
    build = _build_trusted(spark, tables_dir)
    return trusted_plan.read_trusted(spark, build.trusted_path)


def build_trusted_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted table of the newest report of each location, written partitioned."""
    build = _build_trusted(spark, tables_dir, latest_only=True)
    return trusted_plan.read_trusted(spark, build.trusted_path)


def trusted_partition_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written trusted table read back, continent recovered from the folders."""
    build = _build_trusted(spark, tables_dir)
    return files.parquet_scan(spark, build.trusted_path, config.TRUSTED_SCHEMA).select(
        *config.TRUSTED_COLUMNS)


def _build_refined(spark: SparkSession, tables_dir: str, latest_only: bool = False):
    build = _build_trusted(spark, tables_dir, latest_only=latest_only)
    refined_path = fresh_dir(spark, "refined")
    names = refined_plan.LATEST_REPORT_NAMES if latest_only else None
    result = refined_plan.build_refined(spark, build.trusted_path, refined_path,
                                        output_names=names)
    return result, refined_path


def build_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted to refined: per report, whether it was written and how many rows."""
    result, _ = _build_refined(spark, tables_dir)
    return result.status


def build_refined_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined reports over the newest report of each location."""
    result, _ = _build_refined(spark, tables_dir, latest_only=True)
    return result.status


def _register(spark: SparkSession, tables_dir: str):
    result, refined_path = _build_refined(spark, tables_dir)
    database = f"epizone_reports_{uuid.uuid4().hex[:8]}"
    written = [r["report"] for r in result.status.where("written").collect()]
    registered = []
    for name in written:
        schema = refined_plan.REPORT_SCHEMAS[name]
        catalog.register_report_table(spark, database, name, schema,
                                      refined_plan.report_path(refined_path, name))
        registered.append(name)
    return database, registered


def register_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each written report as a catalog table; columns and rows read through it."""
    database, registered = _register(spark, tables_dir)
    if not registered:
        return spark.createDataFrame([], "table_name string, columns int, rows bigint")
    parts = [spark.table(f"`{database}`.`{name}`").groupBy().count().select(
        F.lit(name).alias("table_name"),
        F.lit(len(refined_plan.REPORT_SCHEMAS[name].fields)).cast("int").alias("columns"),
        F.col("count").alias("rows")) for name in registered]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fetch_report(spark: SparkSession, tables_dir: str, name: str = "clusters") -> DataFrame:
    """At most 1,000 rows of one registered report (by default the clusters report).

    An unknown name is rejected; a valid report that was not written (no input rows, or
    too few to cluster) has no rows.
    """
    catalog.check_report_name(name)
    database, registered = _register(spark, tables_dir)
    if name not in registered:
        return spark.createDataFrame([], refined_plan.REPORT_SCHEMAS[name])
    return catalog.fetch_report(spark, database, name)


def report_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top_countries report rendered as JSON records with every value as text."""
    refined_path = fresh_dir(spark, "refined")
    trusted = trusted_input(spark, tables_dir)
    refined_plan.write_reports(spark, trusted, refined_path, names=("top_countries",))
    report = files.read_report_csv(spark, refined_plan.report_path(refined_path, "top_countries"),
                                   refined_plan.REPORT_SCHEMAS["top_countries"])
    return json_records(report)


# ---------------------------------------------------------------- keyed merge and refresh

def _by_period(spark: SparkSession, cases: DataFrame, months: int = 1):
    """(first day, its rows) of every UTC month or quarter in which files were fetched, in order.

    The rows are first laid out by period, so that a step reads its own and not the whole feed.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    path = fresh_dir(spark, "periods")
    cases.withColumn("first", F.trunc(day, {1: "month", 3: "quarter"}[months])).write.partitionBy(
        "first").parquet(path)
    laid_out = spark.read.schema(f"{cases.schema.toDDL()}, first date").parquet(path)
    for (first,) in sorted(laid_out.where("first is not null").select("first").distinct().collect()):
        yield first, laid_out.where(F.col("first") == F.lit(first)).select(*cases.columns)


def merge_reports_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case files merged into a table keyed by location, newer report winning.

    The files of each quarter are merged in one step, as a job that has fallen behind would.
    Then all are offered again, of which none is merged twice.
    """
    cases, root = tables.read_case_reports(spark, tables_dir), fresh_dir(spark, "keyed-latest")
    for _, files_of_quarter in _by_period(spark, cases, months=3):
        incremental.merge_new_files(files_of_quarter, root)
    incremental.merge_new_files(cases, root)
    return incremental.read_merged(spark, root)


def refresh_from_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports after each monthly refresh, which takes in that month's files only."""
    cases, root = tables.read_case_reports(spark, tables_dir), fresh_dir(spark, "refreshed")
    indicator_rows = tables.read_country_indicators(spark, tables_dir)
    states = {incremental.refresh_reports(rows, indicator_rows, root): month
              for month, rows in _by_period(spark, cases)}
    if not states:
        return _empty(spark, "month date, report string, row_key string, measure string, value double")
    return incremental.report_figures(spark, states)


#: 2025-01-01 00:00 UTC in epoch seconds: files fetched before are in the first refresh.
FIRST_REFRESH = 1735689600


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh with the files since 2025 changed in the published reports."""
    rows = trusted_input(spark, tables_dir)
    early = rows.where(F.col("fetched_at") < F.timestamp_seconds(F.lit(FIRST_REFRESH)))
    return changes.refresh_changes(spark, early, rows, fresh_dir(spark, "refined"))


def _refresh_sources(spark: SparkSession, tables_dir: str):
    return refresh.RefreshSources(cases=table_path(tables_dir, "case_reports"),
                                  cases_format="parquet",
                                  indicators=tables.read_country_indicators(spark, tables_dir))


def refresh_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled full refresh; returns its step log."""
    run = refresh.RefreshRun(root=fresh_dir(spark, "refresh"))
    rows = refresh.run_refresh(spark, run, _refresh_sources(spark, tables_dir))
    return refresh.log_frame(spark, rows)


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh stopped after the trusted build, then resumed; returns both attempts' logs."""
    run = refresh.RefreshRun(root=fresh_dir(spark, "refresh"))
    sources = _refresh_sources(spark, tables_dir)
    first = refresh.run_refresh(spark, run, sources, attempt=1, stop_after="build_trusted")
    second = refresh.run_refresh(spark, run, sources, attempt=2)
    return refresh.log_frame(spark, first + second)
