"""Readers for the four input tables, always with declared schemas (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epizone import config
from epizone.session import table_path


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the given schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case report lines as fetched: one row per location line of a fetched file."""
    return read_parquet_table(spark, tables_dir, "case_reports", config.CASE_REPORTS_SCHEMA)


def read_country_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator table: one row per location."""
    return read_parquet_table(spark, tables_dir, "country_indicators", config.INDICATORS_SCHEMA)


def read_indicator_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows sent in load batches."""
    return read_parquet_table(spark, tables_dir, "indicator_updates",
                              config.INDICATOR_UPDATES_SCHEMA)


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of requests to the report service."""
    return read_parquet_table(spark, tables_dir, "report_requests", config.REPORT_REQUESTS_SCHEMA)
