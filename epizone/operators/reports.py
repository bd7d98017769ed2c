"""The refined reports: group totals and counts, numeric summary, top-k, correlations, bands.

Every aggregate here is partial + final (map-side combine), so a continent or location
holding a large share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.bands import hdi_band
from epizone.functions.stats import safe_corr
from epizone.operators.transforms import filter_not_null


def row_count(df: DataFrame) -> int:
    """Number of rows, used to gate reports."""
    return df.count()


def group_totals(df: DataFrame, by: str = "continent", sums=("total_cases", "total_deaths"),
                 means=(("cases_per_thousand", "avg_cases_per_thousand"),)) -> DataFrame:
    """Per group, including NULL: sums of non-NULL values and unweighted means."""
    aggs = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(out) for c, out in means]
    return df.groupBy(by).agg(*aggs)


def group_counts(df: DataFrame, by: str = "continent", out: str = "countries") -> DataFrame:
    """Rows per non-NULL group, largest first."""
    return (df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias(out))
            .orderBy(F.desc(out), F.asc(by)))


def numeric_summary(df: DataFrame, cols=config.SUMMARY_MEASURES) -> DataFrame:
    """One row: the row count, then mean and maximum of each measure that is present."""
    aggs = [F.count(F.lit(1)).alias("total_records")]
    for c in cols:
        if c in df.columns:
            aggs += [F.avg(c).alias(f"avg_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def top_k(df: DataFrame, by: str = "total_cases", k: int = 10,
          cols=("location", "continent", "total_cases", "population", "cases_per_thousand"),
          tie_break=("location",)) -> DataFrame:
    """The ``k`` rows with the greatest non-NULL ``by``, ties broken by ``tie_break``.

    ``orderBy`` directly followed by ``limit`` is planned as a top-k that keeps ``k`` rows
    per task instead of sorting everything.
    """
    order = [F.desc(by)] + [F.asc(c) for c in tie_break]
    return df.where(F.col(by).isNotNull()).orderBy(*order).limit(k).select(*cols)


def top_k_per_group(df: DataFrame, group: str = "continent", by: str = "total_cases",
                    k: int = 10, tie_break=("location",), rank: str = "rank") -> DataFrame:
    """Per non-NULL group, the ``k`` rows with the greatest non-NULL ``by``, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows inside every
    task before the shuffle, so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(by), *[F.asc(c) for c in tie_break])
    return (df.where(F.col(group).isNotNull() & F.col(by).isNotNull())
            .withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))


def group_correlations(df: DataFrame, by: str = "continent", target: str = "cases_per_thousand",
                       features=(("human_development_index", "hdi_cases_correlation"),
                                 ("gdp_per_capita", "gdp_cases_correlation"),
                                 ("population_density", "density_cases_correlation")),
                       count_col: str = "country_count",
                       means=(("human_development_index", "avg_hdi"),
                              ("gdp_per_capita", "avg_gdp"))) -> DataFrame:
    """Per group, including NULL: Pearson correlation of each feature with the target.

    Rows with any input NULL are dropped first.  Ordered by the first correlation,
    descending, NULLs last.
    """
    inputs = [f for f, _ in features] + [target]
    aggs = ([safe_corr(f, target).alias(out) for f, out in features]
            + [F.count(F.lit(1)).alias(count_col)]
            + [F.avg(c).alias(out) for c, out in means])
    first = features[0][1]
    return (filter_not_null(df, inputs).groupBy(by).agg(*aggs)
            .orderBy(F.desc_nulls_last(first), F.asc_nulls_last(by)))


def band_summary(df: DataFrame, value: str = "human_development_index",
                 label: str = "hdi_category", count_col: str = "countries",
                 means=(("cases_per_thousand", "avg_cases_per_thousand"),
                        ("total_deaths_per_million", "avg_deaths_per_million"))) -> DataFrame:
    """Rows with a non-NULL value grouped by band: count and means, by first mean descending."""
    aggs = [F.count(F.lit(1)).alias(count_col)] + [F.avg(c).alias(out) for c, out in means]
    first = means[0][1]
    return (df.where(F.col(value).isNotNull()).withColumn(label, hdi_band(value))
            .groupBy(label).agg(*aggs).orderBy(F.desc_nulls_last(first), F.asc(label)))


def band_by_group(df: DataFrame, group: str = "continent",
                  value: str = "human_development_index", label: str = "hdi_category",
                  rate: str = "cases_per_thousand") -> DataFrame:
    """Rows per (group, band) pair, NULL group included, with the mean rate."""
    return (df.where(F.col(value).isNotNull()).withColumn(label, hdi_band(value))
            .groupBy(group, label)
            .agg(F.count(F.lit(1)).alias("countries"), F.avg(rate).alias(f"avg_{rate}")))


def approx_distinct_per_group(df: DataFrame, group: str = "continent", value: str = "location",
                              out: str = "locations", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per group (NULL group included)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(out))


def sort_report(df: DataFrame, keys) -> DataFrame:
    """Total order on a report: ``(column, descending)`` pairs, descending with NULLs last."""
    order = [F.desc_nulls_last(c) if desc else F.asc(c) for c, desc in keys]
    return df.orderBy(*order)


def report_freshness(trusted: DataFrame) -> DataFrame:
    """Per refined report: how many trusted rows it reads and the newest fetch among them.

    One scan with a conditional aggregate per report; the rows a report reads follow its
    own filter (non-NULL continent, non-NULL cases, complete correlation inputs, a
    development index, or valid clustering rows).
    """
    valid = ((F.col("human_development_index") > 0) & (F.col("gdp_per_capita") > 0)
             & (F.col("population_density") > 0) & F.col("cases_per_thousand").isNotNull())
    complete = (F.col("human_development_index").isNotNull() & F.col("gdp_per_capita").isNotNull()
                & F.col("population_density").isNotNull()
                & F.col("cases_per_thousand").isNotNull())
    reads = {
        "continent_stats": F.col("continent").isNotNull(),
        "numeric_summary": F.lit(True),
        "top_countries": F.col("total_cases").isNotNull(),
        "correlation_analysis": complete,
        "hdi_analysis": F.col("human_development_index").isNotNull(),
        "clusters": valid,
        "cluster_summary": valid,
    }
    aggs = []
    for i, cond in enumerate(reads.values()):
        aggs += [F.count(F.when(cond, 1)).alias(f"n{i}"),
                 F.max(F.when(cond, F.col("fetched_at"))).alias(f"t{i}")]
    wide = trusted.agg(*aggs)
    pairs = ", ".join(f"'{name}', t{i}, n{i}" for i, name in enumerate(reads))
    return wide.selectExpr(
        f"stack({len(reads)}, {pairs}) as (report, newest_fetched_at, lines)")
