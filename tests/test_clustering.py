"""k-means segmentation: local optimum, gates, scaling and explicit-centre assignment."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from epizone.operators import clustering


def _rows(spark, groups, repeats=1, seed=3):
    rng = random.Random(seed)
    rows = []
    for g, (h, gdp, dens) in enumerate(groups):
        for i in range(12):
            row = (f"loc{g}-{i}", "C", h * (1 + rng.uniform(-0.02, 0.02)),
                   gdp * (1 + rng.uniform(-0.02, 0.02)), dens * (1 + rng.uniform(-0.02, 0.02)),
                   1.0 + i)
            rows.extend([row] * repeats)
    return spark.createDataFrame(rows, "location string, continent string, "
                                       "human_development_index double, gdp_per_capita double, "
                                       "population_density double, cases_per_thousand double")


def _check_local_optimum(assigned):
    rows = assigned.select("hdi_scaled", "gdp_scaled", "density_scaled", "cluster").collect()
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append((r[0], r[1], r[2]))
    centres = {c: tuple(sum(v[i] for v in vs) / len(vs) for i in range(3))
               for c, vs in members.items()}
    wrong = 0
    for r in rows:
        point = (r[0], r[1], r[2])
        dist = {c: math.dist(point, ctr) for c, ctr in centres.items()}
        if dist[r["cluster"]] > min(dist.values()) + 1e-9:
            wrong += 1
    assert wrong <= 0.01 * len(rows)
    assert set(members) <= {0, 1, 2, 3}
    return members


def test_recovers_well_separated_groups(spark):
    groups = [(0.5, 1000.0, 10.0), (0.9, 50000.0, 10.0), (0.5, 50000.0, 900.0), (0.9, 1000.0, 900.0)]
    fit = clustering.kmeans_fit(_rows(spark, groups, repeats=3))
    members = _check_local_optimum(fit.assigned)
    labels = {}
    for r in fit.assigned.select("location", "cluster").collect():
        labels.setdefault(r["location"].split("-")[0], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in labels.values())
    assert len({next(iter(v)) for v in labels.values()}) == 4
    assert sum(len(v) for v in members.values()) == 4 * 12 * 3


def test_scales_are_sample_deviations_and_constant_gives_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (4.0, 5.0, 9.0)],
                               "human_development_index double, gdp_per_capita double, "
                               "population_density double")
    scales = clustering.feature_scales(df)
    expected = df.agg(F.stddev_samp("human_development_index")).first()[0]
    assert scales[0] == pytest.approx(expected) and scales[1] == 0.0
    scaled = clustering.scale_features(df, scales).collect()
    assert all(r["gdp_scaled"] == 0.0 for r in scaled)
    assert scaled[0]["hdi_scaled"] == pytest.approx(1.0 / expected)
    points = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    assert clustering.weighted_scales(points, df.columns) == pytest.approx(scales)


def test_gate_on_valid_rows(spark):
    ten = spark.createDataFrame([(f"l{i}", "C", 0.5 + i / 100, 100.0 + i, 5.0 + i, 1.0)
                                 for i in range(10)],
                                "location string, continent string, "
                                "human_development_index double, gdp_per_capita double, "
                                "population_density double, cases_per_thousand double")
    assert clustering.kmeans_fit(ten) is None
    eleven = ten.unionByName(ten.limit(1))
    assert clustering.kmeans_fit(eleven) is not None


def test_valid_rows_filter(spark):
    df = spark.createDataFrame([(0.5, 1.0, 1.0, 0.0), (0.0, 1.0, 1.0, 1.0), (0.5, -1.0, 1.0, 1.0),
                                (0.5, 1.0, 1.0, None), (0.5, 1.0, None, 1.0)],
                               "human_development_index double, gdp_per_capita double, "
                               "population_density double, cases_per_thousand double")
    assert clustering.valid_cluster_rows(df).count() == 1


def test_explicit_centres_agree_with_model(spark):
    groups = [(0.5, 1000.0, 10.0), (0.9, 50000.0, 10.0), (0.5, 50000.0, 900.0)]
    fit = clustering.kmeans_fit(_rows(spark, groups))
    centres = [list(c) for c in fit.model.clusterCenters()]
    relabelled = clustering.assign_to_centres(fit.assigned.withColumnRenamed("cluster", "model"),
                                              centres)
    assert relabelled.where(F.col("model") != F.col("cluster")).count() == 0


def test_summary_and_centres_add_up(spark):
    groups = [(0.5, 1000.0, 10.0), (0.9, 50000.0, 10.0)]
    fit = clustering.kmeans_fit(_rows(spark, groups, repeats=2))
    summary = clustering.cluster_summary(fit.assigned).collect()
    assert sum(r["countries"] for r in summary) == fit.assigned.count()
    centres = clustering.cluster_centres(fit.assigned).collect()
    assert sum(r["rows"] for r in centres) == fit.assigned.count()
    assert [r["cluster"] for r in summary] == sorted(r["cluster"] for r in summary)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_of_the_tables_are_a_local_optimum(spark, data_root, folder):
    from epizone.plans import queries

    trusted = queries.trusted_input(spark, f"{data_root}/{folder}")
    valid = clustering.valid_cluster_rows(trusted)
    fit = clustering.kmeans_fit(valid)
    names = ["hdi_scaled", "gdp_scaled", "density_scaled"]
    centres = {r["cluster"]: [r[n] for n in names]
               for r in clustering.cluster_centres(fit.assigned).collect()}
    assert set(centres) <= {0, 1, 2, 3}
    own = sum((F.col(n) - F.element_at(F.col("_own"), i + 1)) ** 2 for i, n in enumerate(names))
    centre_map = F.create_map(*[x for c, v in centres.items()
                                for x in (F.lit(c), F.array(*[F.lit(float(a)) for a in v]))])
    dists = [sum((F.col(n) - F.lit(float(v[i]))) ** 2 for i, n in enumerate(names))
             for v in centres.values()]
    checked = fit.assigned.withColumn("_own", centre_map[F.col("cluster")]).withColumn(
        "_gap", own - F.least(*dists) if len(dists) > 1 else F.lit(0.0))
    total = checked.count()
    wrong = checked.where(F.col("_gap") > 1e-9).count()
    assert total == valid.count()
    assert wrong <= 0.01 * total
