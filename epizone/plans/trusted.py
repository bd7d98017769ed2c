"""Raw to trusted: parse case figures, join the indicators, add the per-capita rate.

The whole transform is one map-only stage: scan, parse and broadcast join of the fixed-size
indicator table.  One rebalancing shuffle before the partitioned write keeps its files
well-sized.  The per-continent summary is computed from the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epizone import config
from epizone.functions.parsing import parse_count, parse_report_date, per_capita_rate
from epizone.operators import quality
from epizone.operators.dedupe import latest_per_key
from epizone.operators.joins import enrich_left_join
from epizone.operators.reports import group_totals
from epizone.operators.transforms import drop_if_present
from epizone.sources import files


def clean_cases(cases: DataFrame) -> DataFrame:
    """Parse the report date and the two text counts; drop the publisher's code and continent."""
    parsed = (cases.withColumn("last_updated_date", parse_report_date("last_updated_date"))
              .withColumn("total_cases", parse_count("total_cases"))
              .withColumn("total_deaths", parse_count("total_deaths")))
    return drop_if_present(parsed, ("continent", "iso_code"))


def trusted_rows(cases: DataFrame, indicators: DataFrame) -> DataFrame:
    """One trusted row per case row: cleaned figures, exact-text indicator join and the rate."""
    dim = indicators.select("location", "continent", *config.INDICATOR_COLUMNS)
    joined = enrich_left_join(clean_cases(cases), dim, on="location")
    rated = joined.withColumn(config.RATE_COLUMN, per_capita_rate("total_cases", "population"))
    return rated.select(*[c for c in config.TRUSTED_COLUMNS if c in rated.columns])


# Case columns that identify a line and order lines by newness.
LINE_COLUMNS = ("fetch_id", "row_no", "fetched_at", "location")
# Case columns the refined reports read.
REPORT_FACT_COLUMNS = ("last_updated_date", "total_cases", "total_deaths",
                       "total_deaths_per_million")


def latest_trusted_rows(cases: DataFrame, indicators: DataFrame,
                        fact_columns=None) -> DataFrame:
    """Trusted rows of the newest report of each location only.

    ``fact_columns`` limits the case columns carried through the newest-row pick, so
    long text such as ``remarks`` is not moved through the shuffle when no report reads it.
    """
    if fact_columns is not None:
        cases = cases.select(*LINE_COLUMNS, *fact_columns)
    return trusted_rows(latest_per_key(cases, "location"), indicators)


def continent_summary(trusted: DataFrame) -> DataFrame:
    """Totals of cases and deaths and the mean rate per continent, NULL continent included."""
    return group_totals(trusted, by="continent")


def read_trusted(spark: SparkSession, path: str) -> DataFrame:
    """The continent-partitioned trusted table, read back with its declared schema."""
    return files.parquet_scan(spark, path, config.TRUSTED_SCHEMA).select(*config.TRUSTED_COLUMNS)


SUMMARY_SCHEMA = config.schema_of(
    "continent string, total_cases double, total_deaths double, avg_cases_per_thousand double")
QUARANTINE_SCHEMA = config.schema_of(
    "fetch_id bigint, row_no bigint, location string, reason string")


def validate_and_load(cases: DataFrame, indicators: DataFrame, quarantine_path: str,
                      trusted_path: str) -> None:
    """Write failing case lines to the quarantine and load the passing ones as trusted rows.

    Both writes come from one flagged relation; each is a map-only stage over the input.
    """
    passing, failing = quality.split_by_validation(cases, indicators)
    files.parquet_sink(failing.select(*QUARANTINE_SCHEMA.fieldNames()), quarantine_path)
    files.partitioned_parquet_sink(trusted_rows(passing, indicators), trusted_path, "continent")


@dataclass(frozen=True)
class TrustedBuild:
    """Where a trusted build wrote its table and summary."""

    trusted_path: str
    summary_path: str


def build_trusted(spark: SparkSession, cases_path: str, indicators_path: str,
                  trusted_path: str, summary_path: str, source_format: str = "csv",
                  latest_only: bool = False) -> TrustedBuild:
    """Read the raw case and indicator files with declared schemas and write the trusted zone.

    ``source_format`` is ``csv`` for the raw zone written by the landing jobs, or
    ``parquet``.  The trusted table overwrites the previous one, partitioned by continent
    with the NULL continent kept; the continent summary is written as Parquet next to it.
    """
    if source_format == "csv":
        cases = files.spread_small_input(files.csv_scan(spark, cases_path, config.CASE_REPORTS_SCHEMA))
        indicators = files.csv_scan(spark, indicators_path, config.INDICATORS_SCHEMA)
    else:
        cases = files.spread_small_input(
            spark.read.schema(config.CASE_REPORTS_SCHEMA).parquet(cases_path))
        indicators = spark.read.schema(config.INDICATORS_SCHEMA).parquet(indicators_path)
    rows = latest_trusted_rows(cases, indicators) if latest_only else trusted_rows(cases, indicators)
    files.partitioned_parquet_sink(rows, trusted_path, by="continent")
    written = read_trusted(spark, trusted_path)
    files.parquet_sink(continent_summary(written), summary_path)
    return TrustedBuild(trusted_path, summary_path)


def main(argv=None) -> None:
    """Batch entry point: ``python -m epizone.plans.trusted --cases ... --indicators ...``."""
    import argparse

    from epizone.session import build_session

    parser = argparse.ArgumentParser(description="Raw case and indicator files to the trusted zone")
    parser.add_argument("--cases", required=True, help="raw case file(s)")
    parser.add_argument("--indicators", required=True, help="raw indicator snapshot")
    parser.add_argument("--trusted", required=True, help="trusted table folder")
    parser.add_argument("--summary", required=True, help="continent summary folder")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    parser.add_argument("--latest-only", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    build_trusted(spark, args.cases, args.indicators, args.trusted, args.summary,
                  source_format=args.format, latest_only=args.latest_only)


if __name__ == "__main__":
    main()
