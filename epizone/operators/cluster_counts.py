"""How well different numbers of k-means clusters fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epizone import config
from epizone.operators.clustering import (
    SCALED_NAMES, scale_features, valid_cluster_rows, weighted_scales)
from epizone.operators.joins import within_limits

#: Starts tried for each number of clusters.
STARTS = 48


def cluster_costs(rows: DataFrame, most: int = 10, features=config.CLUSTER_FEATURES,
                  min_rows: int = config.CLUSTERS.min_rows, starts: int = STARTS) -> DataFrame:
    """``k, cost, explained`` for 1 to ``most`` clusters of the valid rows.

    ``cost`` adds up all rows' squared distances to the nearest centre, in scaled features.
    Rows are first grouped to distinct feature vectors with their counts.  There are no more of
    these than stored locations, so they may travel to all tasks, and every task improves some
    of the starts for each k.  The next centre of a start is the best of several points, drawn
    in proportion to their distance so far.  A k that does worse than k - 1 has its cost, since
    it may leave a centre unused.  No rows come out for fewer than ``min_rows`` valid ones.
    """
    spark = rows.sparkSession
    points = valid_cluster_rows(rows).groupBy(*features).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).persist()
    try:
        total = points.agg(F.sum("weight")).first()[0] or 0
        if total < min_rows:
            return spark.createDataFrame([], "k int, cost double, explained double")
        if not within_limits(points, config.JOINS.broadcast_max_rows, config.JOINS.broadcast_max_bytes):
            raise ValueError("too many distinct feature vectors to compare numbers of clusters")
        names = [SCALED_NAMES.get(c, f"{c}_scaled") for c in features]
        scaled = scale_features(points, weighted_scales(points, features), features, names)
        own = np.array(sorted(map(tuple, scaled.select(*names, "weight").collect())))
    finally:
        points.unpersist()
    shared = spark.sparkContext.broadcast(own)

    def improve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, weight = shared.value[:, :-1], shared.value[:, -1]

        def distances(centres):
            return ((x[:, None] - centres[None]) ** 2).sum(axis=2)

        def cost_of(k, seed):
            random = np.random.default_rng([k, seed])
            centres = (weight @ x / weight.sum())[None] if k == 1 else x[
                random.choice(len(x), 1, p=weight / weight.sum())]
            while len(centres) < k:
                nearest = distances(centres).min(axis=1)
                share = weight * nearest
                if not share.sum():
                    return 0.0
                drawn = random.choice(len(x), 8, p=share / share.sum())
                left = weight @ np.minimum(nearest[:, None], distances(x[drawn]))
                centres = np.r_[centres, x[drawn[[left.argmin()]]]]
            cost = np.inf
            while True:
                apart = distances(centres)
                nearest, now = apart.argmin(axis=1), weight @ apart.min(axis=1)
                if not now < cost:
                    return cost
                cost = now
                for c in np.unique(nearest):
                    mine = nearest == c
                    centres[c] = weight[mine] @ x[mine] / weight[mine].sum()

        for batch in batches:
            yield pd.DataFrame({"k": batch.k, "cost": [
                float(cost_of(int(k), int(s))) for k, s in zip(batch.k, batch.start)]})

    tried = spark.range(most * starts).select(
        (F.col("id") % most + 1).cast("int").alias("k"), F.floor(F.col("id") / most).alias("start"))
    best = tried.mapInPandas(improve, "k int, cost double").groupBy("k").agg(F.min("cost").alias("cost"))
    # One row for each k: a window over them all is small.
    falling = best.select("k", F.min("cost").over(Window.orderBy("k")).alias("cost"))
    first = F.max("cost").over(Window.partitionBy())
    return falling.select("k", "cost", F.try_divide(first - F.col("cost"), first).alias("explained"))
