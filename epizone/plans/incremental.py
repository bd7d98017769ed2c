"""Refreshing stored results from newly fetched files only.

The reports' state has one row per location text, with counts, sums, extremes and squared
deviations of its parsed figures, and the rows with the most cases.  A refresh adds those of the
new files and computes the reports from the sums, so its work follows the new files and the
number of locations, not the feed's history.  Indicators aren't part of the state: corrected ones
count for all rows from the next refresh on, as in a full rebuild.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.bands import hdi_band
from epizone.functions.parsing import per_capita_rate
from epizone.operators import reports
from epizone.operators.joins import checked_broadcast
from epizone.plans.changes import figures
from epizone.plans.ingest import merge_newest
from epizone.plans.trusted import clean_cases
from epizone.sources.intake import state_folder, take_in

#: Figures summed per location.
SUMMED = ("total_cases", "total_deaths", "total_deaths_per_million")
#: The refreshed reports, each with the column that tells its rows apart.
REFRESHED = {"trusted_continent_summary": "continent", "continent_stats": "continent",
             "numeric_summary": None, "top_countries": "place",
             "correlation_analysis": "continent", "hdi_analysis": "hdi_category"}
TOP_ROWS = ("location", "total_cases", "fetch_id", "row_no")


# ---------------------------------------------------------------- newest report per location

def merge_new_files(cases: DataFrame, root: str) -> bool:
    """Merge the files not merged yet into the table keyed by location; False if there are none."""
    def merge(rows, old, new):
        stored = rows.sparkSession.read.schema(rows.schema).parquet(old) if old else None
        merge_newest(stored, rows).write.parquet(new)

    return take_in(cases, root, merge) is not None


def read_merged(spark: SparkSession, root: str, schema=config.CASE_REPORTS_SCHEMA) -> DataFrame:
    """The newest row of each location over all files merged so far."""
    folder = state_folder(spark, root)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- sums per location

def location_sums(clean: DataFrame) -> DataFrame:
    """Per location text: rows, and count, sum and maximum of each figure, and the spread of cases.

    ``spread_cases`` is the sum of squared deviations from the location's mean.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.min("total_cases").alias("min_total_cases"),
            F.coalesce(F.var_pop("total_cases") * F.count("total_cases"), F.lit(0.0)).alias("spread_cases")]
    for c in SUMMED:
        aggs += [F.count(c).alias(f"n_{c}"), F.sum(c).alias(f"sum_{c}"), F.max(c).alias(f"max_{c}")]
    return clean.groupBy("location").agg(*aggs)


def add_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The sums of both, each of which has at most one row per location.

    Two groups' joint spread is the sum of theirs and of what lies between their means.
    """
    n, total = F.col("n_total_cases"), F.col("sum_total_cases")
    mean = F.try_divide(total, n)
    between = F.pow(F.max(mean) - F.min(mean), 2) * F.try_divide(F.min(n) * F.max(n), F.sum(n))
    aggs = {"spread_cases": F.sum("spread_cases") + F.coalesce(between, F.lit(0.0))}
    for c in new.columns:
        how = {"max": F.max, "min": F.min}.get(c.split("_")[0], F.sum)
        aggs.setdefault(c, how(c))
    return stored.unionByName(new).groupBy("location").agg(
        *[aggs[c].alias(c) for c in new.columns if c != "location"])


# ---------------------------------------------------------------- reports from the sums

def _mean(total: str | Column, n: str | Column) -> Column:
    return F.try_divide(F.sum(total), F.sum(n))


def correlations(sums: DataFrame) -> DataFrame:
    """Correlation of the indicators with the rate per continent, each location weighing its rows.

    Only locations with all indicators take part, so the windows hold no more rows than the
    indicator table.
    """
    group, n = Window.partitionBy("continent"), F.col("n_rate")
    rows = sums.where(F.col("n_rate") > 0).dropna(subset=list(config.CLUSTER_FEATURES))
    rows = rows.withColumn("_y", F.col("sum_rate") / n)
    for c in (*config.CLUSTER_FEATURES, "_y"):
        rows = rows.withColumn(f"off_{c}", F.col(c) - F.sum(n * F.col(c)).over(group) / F.sum(n).over(group))
    y = F.col("off__y")
    spread_y = F.sum(F.col("spread_rate") + n * y * y)
    varies_y = F.min("min_rate") != F.max("max_rate")

    def corr(c: str) -> Column:
        x = F.col(f"off_{c}")
        return F.when((F.min(c) != F.max(c)) & varies_y, F.try_divide(
            F.sum(n * x * y), F.sqrt(F.sum(n * x * x)) * F.sqrt(spread_y)))

    return rows.groupBy("continent").agg(
        corr("human_development_index").alias("hdi_cases_correlation"),
        corr("gdp_per_capita").alias("gdp_cases_correlation"),
        corr("population_density").alias("density_cases_correlation"),
        F.sum(n).alias("country_count"),
        _mean(n * F.col("human_development_index"), n).alias("avg_hdi"),
        _mean(n * F.col("gdp_per_capita"), n).alias("avg_gdp"))


def reports_from_sums(sums: DataFrame, top: DataFrame, indicators: DataFrame) -> dict[str, DataFrame]:
    """The refreshed reports by name, from the state and the indicator table."""
    dim = checked_broadcast(indicators.select("location", "continent", "population", *config.CLUSTER_FEATURES))
    rate = {c: per_capita_rate(f"{c}_total_cases", "population") for c in ("sum", "min", "max")}
    per_row = per_capita_rate(F.lit(1.0), "population")
    known = sums.join(dim, "location", "left").select(
        "*", *[r.alias(f"{c}_rate") for c, r in rate.items()],
        F.when(per_row.isNotNull(), F.col("n_total_cases")).otherwise(0).alias("n_rate"),
        (F.col("spread_cases") * per_row * per_row).alias("spread_rate"),
        F.when(F.col("population").isNotNull(), F.col("rows")).alias("n_population"),
        (F.col("population") * F.col("rows")).alias("sum_population"),
        F.col("population").alias("max_population"))
    measures = {"total_cases": "total_cases", "total_deaths": "total_deaths", "population": "population",
                "cases_per_thousand": "rate"}
    summary = [F.sum("rows").alias("total_records")]
    for name, c in measures.items():
        summary += [_mean(f"sum_{c}", f"n_{c}").alias(f"avg_{name}"), F.max(f"max_{c}").alias(f"max_{name}")]
    order = Window.orderBy(F.desc("total_cases"), "location", "fetch_id", "row_no")
    return {
        "trusted_continent_summary": known.groupBy("continent").agg(
            F.sum("sum_total_cases").alias("total_cases"), F.sum("sum_total_deaths").alias("total_deaths"),
            _mean("sum_rate", "n_rate").alias("avg_cases_per_thousand")),
        "continent_stats": known.where("continent is not null").groupBy("continent").agg(
            F.sum("rows").alias("countries")),
        "numeric_summary": known.agg(*summary),
        "top_countries": top.join(dim, "location", "left").select(
            F.row_number().over(order).cast("string").alias("place"), "location", "continent", "total_cases",
            "population", per_capita_rate("total_cases", "population").alias("cases_per_thousand")),
        "correlation_analysis": correlations(known),
        "hdi_analysis": known.where("human_development_index is not null").groupBy(
            hdi_band("human_development_index").alias("hdi_category")).agg(
            F.sum("rows").alias("countries"), _mean("sum_rate", "n_rate").alias("avg_cases_per_thousand"),
            _mean("sum_total_deaths_per_million", "n_total_deaths_per_million").alias("avg_deaths_per_million")),
    }


def refresh_reports(cases: DataFrame, indicators: DataFrame, root: str) -> str | None:
    """Take the new files among ``cases`` into the stored reports; return the new state's folder.

    The folder holds the sums, the top rows and, under ``report=<name>``, each report.  All
    become visible together.  Without new files nothing is written and None is returned.
    """
    spark = cases.sparkSession

    def merge(rows, old, new):
        clean = clean_cases(rows)
        sums, top = location_sums(clean), clean.select(*TOP_ROWS)
        if old:
            sums = add_sums(spark.read.parquet(f"{old}/sums"), sums)
            top = spark.read.parquet(f"{old}/top").unionByName(top)
        top = reports.top_k(top, cols=TOP_ROWS, tie_break=("location", "fetch_id", "row_no"))
        for name, state in (("sums", sums), ("top", top)):
            state.write.parquet(f"{new}/{name}")
        stored = [spark.read.schema(s.schema).parquet(f"{new}/{name}") for name, s in (("sums", sums), ("top", top))]
        found = reports_from_sums(*stored, indicators)
        with ThreadPoolExecutor(len(found)) as pool:  # small jobs, run side by side
            list(pool.map(lambda name: found[name].coalesce(1).write.parquet(f"{new}/report={name}"), found))

    return take_in(cases, root, merge)


def report_figures(spark: SparkSession, states: dict[str, object]) -> DataFrame:
    """``month, report, row_key, measure, value`` of the reports in each state's folder.

    ``states`` gives each folder, all of one root, the month that it is listed under.
    """
    root = next(iter(states)).rsplit("/", 1)[0]
    months = F.broadcast(spark.createDataFrame(
        [(folder.rsplit("=", 1)[1], month) for folder, month in states.items()], "state string, month date"))
    found = []
    for name, key in REFRESHED.items():
        rows = spark.read.option("basePath", root).parquet(*[f"{s}/report={name}" for s in states])
        measures = [c for c, kind in rows.dtypes if kind in ("double", "bigint")]
        found.append(figures(rows.drop("report"), name, key, measures, keep=("state",)))
    return reduce(DataFrame.union, found).join(months, "state").select(
        "month", "report", "row_key", "measure", "value")
