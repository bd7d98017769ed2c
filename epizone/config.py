"""Column names, schemas, thresholds and report names shared by every module."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def schema_of(ddl: str) -> T.StructType:
    """StructType from ``"name type, name type"`` with simple type names."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


# Numeric indicator columns of the indicator table, in table order.
INDICATOR_COLUMNS = (
    "population",
    "population_density",
    "median_age",
    "aged_65_older",
    "aged_70_older",
    "gdp_per_capita",
    "extreme_poverty",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "female_smokers",
    "male_smokers",
    "handwashing_facilities",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
)

INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
)

INDICATOR_UPDATES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("row_no", T.LongType())]
    + list(INDICATORS_SCHEMA.fields)
)

CASE_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("last_updated_date", T.StringType()),
        T.StructField("total_cases", T.StringType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("total_cases_per_million", T.DoubleType()),
        T.StructField("total_deaths_per_million", T.DoubleType()),
        T.StructField("remarks", T.StringType()),
    ]
)
CASE_COLUMNS = tuple(CASE_REPORTS_SCHEMA.fieldNames())

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("event_table", T.StringType()),
    ]
)

# Trusted rows: the case columns minus the publisher's code and continent, with the case
# figures parsed, then the indicators, the indicator table's continent and the rate.
TRUSTED_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("last_updated_date", T.DateType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("total_cases_per_million", T.DoubleType()),
        T.StructField("total_deaths_per_million", T.DoubleType()),
        T.StructField("remarks", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
    + [
        T.StructField("continent", T.StringType()),
        T.StructField("cases_per_thousand", T.DoubleType()),
    ]
)
TRUSTED_COLUMNS = tuple(TRUSTED_SCHEMA.fieldNames())

# Development-index bands: inclusive lower bound and label, highest first; values below
# the last bound get LOW_HDI_LABEL.  The labels use U+2265 for "greater than or equal".
HDI_BANDS = (
    (0.8, "Very High HDI (≥0.8)"),
    (0.7, "High HDI (0.7-0.8)"),
    (0.55, "Medium HDI (0.55-0.7)"),
)
LOW_HDI_LABEL = "Low HDI (<0.55)"

# The seven refined reports, with the folder group each is written under.
REPORT_GROUPS = {
    "continent_stats": "descriptive",
    "numeric_summary": "descriptive",
    "top_countries": "exploratory",
    "correlation_analysis": "exploratory",
    "hdi_analysis": "exploratory",
    "clusters": "advanced",
    "cluster_summary": "advanced",
}
REPORT_NAMES = tuple(REPORT_GROUPS)

SUMMARY_MEASURES = ("total_cases", "total_deaths", "population", "cases_per_thousand")
CLUSTER_FEATURES = ("human_development_index", "gdp_per_capita", "population_density")
RATE_COLUMN = "cases_per_thousand"


@dataclass(frozen=True)
class ClusterSettings:
    """k-means settings: four centres, a fixed seed, and a minimum number of valid rows."""

    k: int = 4
    seed: int = 42
    max_iter: int = 40
    tol: float = 1e-4
    min_rows: int = 11


@dataclass(frozen=True)
class JoinSettings:
    """Largest dimension, in rows and bytes, that is broadcast to every task instead of shuffled."""

    broadcast_max_rows: int = 200_000
    broadcast_max_bytes: int = 256 << 20


CLUSTERS = ClusterSettings()
JOINS = JoinSettings()
