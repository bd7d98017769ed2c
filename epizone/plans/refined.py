"""Trusted to refined: compute and write the seven reports, and name those skipped.

The trusted table is read with its declared schema; each report is one small aggregate
over the few Parquet columns it reads, written as a single CSV file.  A report is
skipped, keeping its previous files, when a column it reads is missing; the two
cluster reports are skipped together when too few rows are valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epizone import config
from epizone.operators import clustering, reports
from epizone.sources import files

# Columns each report reads, used to gate it.
REPORT_INPUTS = {
    "continent_stats": ("continent",),
    "numeric_summary": (),
    "top_countries": ("location", "continent", "total_cases", "population",
                      "cases_per_thousand"),
    "correlation_analysis": ("continent", "human_development_index", "gdp_per_capita",
                             "population_density", "cases_per_thousand"),
    "hdi_analysis": ("human_development_index", "cases_per_thousand",
                     "total_deaths_per_million"),
    "clusters": ("location", "continent", "human_development_index", "gdp_per_capita",
                 "population_density", "cases_per_thousand"),
    "cluster_summary": ("location", "continent", "human_development_index", "gdp_per_capita",
                        "population_density", "cases_per_thousand"),
}

# Reports whose rows are sorted; their single file keeps that order.
ORDERED_REPORTS = {"continent_stats", "correlation_analysis", "hdi_analysis", "top_countries",
                   "cluster_summary"}

# Column types of each report, as written.
REPORT_SCHEMAS = {
    "continent_stats": config.schema_of("continent string, countries bigint"),
    "numeric_summary": config.schema_of(
        "total_records bigint, avg_total_cases double, max_total_cases double, "
        "avg_total_deaths double, max_total_deaths double, avg_population double, "
        "max_population double, avg_cases_per_thousand double, max_cases_per_thousand double"),
    "top_countries": config.schema_of(
        "location string, continent string, total_cases double, population double, "
        "cases_per_thousand double"),
    "correlation_analysis": config.schema_of(
        "continent string, hdi_cases_correlation double, gdp_cases_correlation double, "
        "density_cases_correlation double, country_count bigint, avg_hdi double, avg_gdp double"),
    "hdi_analysis": config.schema_of(
        "hdi_category string, countries bigint, avg_cases_per_thousand double, "
        "avg_deaths_per_million double"),
    "clusters": config.schema_of(
        "location string, continent string, cluster int, human_development_index double, "
        "gdp_per_capita double, cases_per_thousand double"),
    "cluster_summary": config.schema_of(
        "cluster int, countries bigint, avg_hdi double, avg_gdp double, avg_density double, "
        "avg_cases_per_thousand double"),
}

STATUS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("rows", T.LongType()),
])


def report_path(refined_path: str, name: str, out_name: str | None = None) -> str:
    """Folder of one report under the refined zone."""
    return f"{refined_path}/{config.REPORT_GROUPS[name]}/{out_name or name}"

# Output names of the reports computed over the newest report of each location.
LATEST_REPORT_NAMES = {
    "continent_stats": "continent_stats_latest",
    "numeric_summary": "numeric_summary_latest",
    "top_countries": "top_countries_latest",
    "correlation_analysis": "correlation_latest",
    "hdi_analysis": "hdi_analysis_latest",
    "clusters": "clusters_latest",
    "cluster_summary": "cluster_summary_latest",
}


def compute_reports(trusted: DataFrame, tie_break=("location", "fetch_id", "row_no")):
    """Report name -> zero-argument function giving its DataFrame, or None when skipped.

    The functions are lazy so that only the reports asked for are computed; the two
    cluster reports share one fit.
    """
    present = set(trusted.columns)
    usable = {name: all(c in present for c in cols) for name, cols in REPORT_INPUTS.items()}
    measures = [c for c in config.SUMMARY_MEASURES if c in present]
    ties = tuple(c for c in tie_break if c in present)
    fitted = {}

    def fit():
        if "fit" not in fitted:
            fitted["fit"] = clustering.kmeans_fit(clustering.valid_cluster_rows(trusted))
        return fitted["fit"]

    def clusters():
        result = fit()
        return clustering.clusters_report(result.assigned) if result else None

    def cluster_summary():
        result = fit()
        return clustering.cluster_summary(result.assigned) if result else None

    makers = {
        "continent_stats": lambda: reports.group_counts(trusted),
        "numeric_summary": lambda: reports.numeric_summary(trusted, measures),
        "top_countries": lambda: reports.top_k(trusted, tie_break=ties),
        "correlation_analysis": lambda: reports.group_correlations(trusted),
        "hdi_analysis": lambda: reports.band_summary(trusted),
        "clusters": clusters,
        "cluster_summary": cluster_summary,
    }
    if not measures:
        usable["numeric_summary"] = False
    return {name: (makers[name] if usable[name] else None) for name in makers}


@dataclass
class RefinedBuild:
    """Outcome of a refined build: per-report status and the names skipped."""

    status: DataFrame
    skipped: list[str]


def write_reports(spark: SparkSession, trusted: DataFrame, refined_path: str,
                  names=config.REPORT_NAMES, tie_break=("location", "fetch_id", "row_no"),
                  output_names: dict | None = None):
    """Write each named report that can be computed; return [(output name, written, rows)].

    ``output_names`` renames reports (and their folders) on output.
    """
    output_names = output_names or {}
    # No cache: each report scans only the Parquet columns it reads, which at scale is
    # cheaper than materialising every column any report uses.
    makers = compute_reports(trusted, tie_break)
    status = []
    for name in names:
        out_name = output_names.get(name, name)
        maker = makers.get(name)
        df = maker() if maker else None
        if df is None:
            status.append((out_name, False, None))
            continue
        path = report_path(refined_path, name, out_name)
        if name not in ORDERED_REPORTS:  # clusters has a row for each trusted one
            df = files.in_one_partition(df)
        written = files.csv_write(df, path, single_file=True, ordered=True)
        status.append((out_name, True, written))
    return status


def build_refined(spark: SparkSession, trusted_path: str, refined_path: str,
                  schema: T.StructType = config.TRUSTED_SCHEMA,
                  output_names: dict | None = None) -> RefinedBuild:
    """Read the trusted table with its declared schema and write the refined reports.

    An empty trusted table writes nothing and returns an empty status.
    """
    trusted = files.parquet_scan(spark, trusted_path, schema)
    if trusted.limit(1).count() == 0:
        return RefinedBuild(spark.createDataFrame([], STATUS_SCHEMA), [])
    status = write_reports(spark, trusted, refined_path, output_names=output_names)
    return RefinedBuild(spark.createDataFrame(status, STATUS_SCHEMA),
                        [name for name, written, _ in status if not written])


def main(argv=None) -> None:
    """Batch entry point: ``python -m epizone.plans.refined --trusted ... --refined ...``.

    Prints the names of skipped reports, one per line.
    """
    import argparse

    from epizone.session import build_session

    parser = argparse.ArgumentParser(description="Trusted zone to the refined reports")
    parser.add_argument("--trusted", required=True, help="trusted table folder")
    parser.add_argument("--refined", required=True, help="refined output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = build_refined(spark, args.trusted, args.refined)
    for name in result.skipped:
        print(name)


if __name__ == "__main__":
    main()
