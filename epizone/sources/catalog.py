"""Report tables in the Spark catalog: registration, refresh and capped fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epizone import config
from epizone.sources.files import lines_are_rows


def _ddl_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def sql_over_view(df: DataFrame, name: str, sql: str, cache: bool = True) -> DataFrame:
    """Cache a table, name it as a temporary view and query it in SQL."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def register_report_table(spark: SparkSession, database: str, name: str,
                          schema: T.StructType, path: str) -> str:
    """Create ``database`` and an external CSV table over ``path`` if missing, then refresh.

    The table reads the report dialect: comma separator, double-quote quoting, header
    line skipped, with the report's own column types.  Refreshing drops cached file
    listings, so a report rewritten in place reads back fresh.  A report is read in parts
    if no cell holds a line break; registering it again after a rewrite checks that anew.
    """
    whole = str(not lines_are_rows(spark, path)).lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING csv "
        f"OPTIONS (header 'true', sep ',', quote '\"', escape '\"', multiLine '{whole}', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        f"timestampFormat \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\") LOCATION '{location}'")
    table = f"`{database}`.`{name}`"
    spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('multiLine' = '{whole}')")
    spark.catalog.refreshTable(table)
    return table


def check_report_name(name, valid=config.REPORT_NAMES) -> None:
    """Reject anything but the exact text of a valid report name."""
    if not isinstance(name, str) or name not in valid:
        raise ValueError(f"invalid report name {name!r}; valid names: {sorted(valid)}")


def fetch_report(spark: SparkSession, database: str, name: str, limit: int = 1000,
                 valid=config.REPORT_NAMES) -> DataFrame:
    """At most ``limit`` rows of one report table, in no promised order.

    Cached listings are dropped first, so a report rewritten in place reads back fresh.
    Names compare as exact text; any other name raises ``ValueError`` listing the valid
    names in ascending order.
    """
    check_report_name(name, valid)
    table = f"`{database}`.`{name}`"
    spark.catalog.refreshTable(table)
    return spark.table(table).limit(limit)
