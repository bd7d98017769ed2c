"""The case rate that a location's indicators suggest, by a least-squares fit."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone import config

#: Directions in which the scaled indicators vary less than this share don't count.
LEAST_SHARE = 1e-10


def expected_rates(rows: DataFrame, features=config.CLUSTER_FEATURES, target: str = config.RATE_COLUMN,
                   min_rows: int = config.CLUSTERS.min_rows) -> DataFrame:
    """``location, continent``, the rate, ``expected_rate`` and ``difference`` per valid row.

    Valid rows have all features finite and above 0 and a finite rate; with fewer than
    ``min_rows`` of them there is no output.  The fit is linear with a constant term and
    weighs all rows alike.  Tasks only add up means, variances and covariances, which merge, so
    one small matrix reaches the driver.  Features are compared in units of their own spread;
    one that is constant, or follows from the others, changes no fitted value.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in (*features, target)]
    valid = rows
    for condition in (*finite, *[F.col(c) > 0 for c in features]):
        valid = valid.where(condition)
    names = [*features, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = valid.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean {c}") for c in names],
        *[(F.min(c) < F.max(c)).alias(f"varies {c}") for c in features],
        *[F.covar_pop(names[i], names[j]).alias(f"{i} {j}") for i, j in pairs]).first()
    if found.n < min_rows:
        return rows.select("location", "continent", target, F.col(target).alias("expected_rate"),
                           F.col(target).alias("difference")).limit(0)
    together = np.zeros((len(names), len(names)))
    for i, j in pairs:
        together[i, j] = together[j, i] = found[f"{i} {j}"]
    used = [k for k, c in enumerate(features) if found[f"varies {c}"]]
    spread = np.sqrt(np.diag(together)[used])
    slopes = np.linalg.pinv(together[np.ix_(used, used)] / np.outer(spread, spread), rcond=LEAST_SHARE,
                            hermitian=True) @ (together[used, -1] / spread) / spread
    expected = F.lit(found[f"mean {target}"])
    for k, slope in zip(used, slopes.tolist()):
        expected = expected + F.lit(slope) * (F.col(features[k]) - F.lit(found[f"mean {features[k]}"]))
    return valid.select("location", "continent", target, expected.alias("expected_rate")).withColumn(
        "difference", F.col(target) - F.col("expected_rate"))
