"""k-means segmentation of locations on scaled indicators.

Feature scales (sample standard deviations) come from one aggregate; only those three
numbers and the fitted centres reach the driver.  Assignment and summaries are plain
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone import config
from epizone.operators.transforms import filter_valid_features

SCALED_NAMES = {
    "human_development_index": "hdi_scaled",
    "gdp_per_capita": "gdp_scaled",
    "population_density": "density_scaled",
}


def valid_cluster_rows(df: DataFrame, features=config.CLUSTER_FEATURES,
                       rate: str = config.RATE_COLUMN) -> DataFrame:
    """Rows whose features are all above 0 and whose rate is non-NULL (0 allowed)."""
    return filter_valid_features(df, positive=features, required=(rate,))


def feature_scales(df: DataFrame, features=config.CLUSTER_FEATURES) -> list[float]:
    """Sample standard deviation of each feature; 0 where it is constant or undefined."""
    row = df.agg(*[F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(c)
                   for c in features]).first()
    return [float(row[c]) if row[c] is not None else 0.0 for c in features]


def scale_features(df: DataFrame, scales, features=config.CLUSTER_FEATURES,
                   names=None) -> DataFrame:
    """Add each feature divided by its scale (not centred); a zero scale gives 0."""
    names = names or [SCALED_NAMES.get(c, f"{c}_scaled") for c in features]
    out = df
    for c, s, name in zip(features, scales, names):
        out = out.withColumn(name, F.col(c) / F.lit(s) if s != 0 else F.lit(0.0))
    return out


def assemble_features(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Pack columns, in order, into one ML vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


@dataclass
class ClusterFit:
    """A fitted segmentation: the scaled, labelled rows and the model."""

    assigned: DataFrame
    model: KMeansModel
    scales: list[float]


def weighted_scales(points: DataFrame, features, weight: str = "weight") -> list[float]:
    """Sample standard deviations of the features over rows given as weighted points."""
    w = F.col(weight)
    first = points.agg(F.sum(w).alias("n"),
                       *[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in features]).first()
    n = first["n"]
    if not n or n < 2:
        return [0.0 for _ in features]
    spread = points.agg(*[F.when(F.min(c) < F.max(c), F.sum(
        w * (F.col(c) - F.lit(first[c])) ** 2)).otherwise(0.0).alias(c) for c in features]).first()
    return [float((spread[c] / (n - 1)) ** 0.5) for c in features]


def kmeans_fit(valid: DataFrame, settings=config.CLUSTERS,
               features=config.CLUSTER_FEATURES) -> ClusterFit | None:
    """Scale, fit k-means and label every valid row; None when there are too few rows.

    Rows repeating a location share its feature vector, so one map-side aggregate turns
    the rows into distinct feature vectors weighted by how many rows hold them.  The row
    count gate, the sample deviations and the fit all run on those weighted points:
    Lloyd's updates on weighted points equal those on all rows, and the points are
    bounded by the number of distinct indicator triples, not by the number of reports.
    Every row is then labelled with its nearest centre in one map-only pass, so equal
    vectors share a cluster.
    """
    names = [SCALED_NAMES.get(c, f"{c}_scaled") for c in features]
    points = valid.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = points.persist()
    try:
        total = points.agg(F.sum("weight")).first()[0] or 0
        if total < settings.min_rows:
            return None
        scales = weighted_scales(points, features)
        scaled_points = assemble_features(scale_features(points, scales, features, names), names)
        model = KMeans(k=settings.k, seed=settings.seed, maxIter=settings.max_iter,
                       tol=settings.tol, featuresCol="features", predictionCol="cluster",
                       weightCol="weight").fit(scaled_points)
    finally:
        points.unpersist()
    scaled = assemble_features(scale_features(valid, scales, features, names), names)
    assigned = model.transform(scaled).drop("features")
    return ClusterFit(assigned=assigned, model=model, scales=scales)


def assign_to_centres(df: DataFrame, centres, names=("hdi_scaled", "gdp_scaled", "density_scaled"),
                      out: str = "cluster") -> DataFrame:
    """Label rows with the id of the nearest of explicit centres (Euclidean, first id on ties)."""
    dists = [
        F.struct(
            sum((F.col(n) - F.lit(float(v))) ** 2 for n, v in zip(names, centre)).alias("d"),
            F.lit(i).alias("id"),
        )
        for i, centre in enumerate(centres)
    ]
    return df.withColumn(out, F.array_min(F.array(*dists))["id"].cast("int"))


def assign_clusters(scaled: DataFrame, model_or_centres,
                    names=("hdi_scaled", "gdp_scaled", "density_scaled")) -> DataFrame:
    """Label scaled rows with their nearest centre, from a fitted model or explicit centres."""
    if isinstance(model_or_centres, KMeansModel):
        return model_or_centres.transform(assemble_features(scaled, names)).drop("features")
    return assign_to_centres(scaled, model_or_centres, names)


def clusters_report(assigned: DataFrame) -> DataFrame:
    """The clusters report: identity, cluster and the unscaled indicators."""
    return assigned.select("location", "continent", F.col("cluster").cast("int").alias("cluster"),
                           "human_development_index", "gdp_per_capita", "cases_per_thousand")


def cluster_summary(assigned: DataFrame, id_col: str = "location") -> DataFrame:
    """Per cluster: non-NULL ids and the means of the unscaled features and the rate."""
    return (assigned.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count(id_col).alias("countries"),
                 F.avg("human_development_index").alias("avg_hdi"),
                 F.avg("gdp_per_capita").alias("avg_gdp"),
                 F.avg("population_density").alias("avg_density"),
                 F.avg("cases_per_thousand").alias("avg_cases_per_thousand"))
            .orderBy("cluster"))


def cluster_centres(assigned: DataFrame,
                    names=("hdi_scaled", "gdp_scaled", "density_scaled")) -> DataFrame:
    """Per cluster: the mean scaled features of its rows (its centre) and its row count."""
    return (assigned.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(*[F.avg(n).alias(n) for n in names], F.count(F.lit(1)).alias("rows"))
            .orderBy("cluster"))
