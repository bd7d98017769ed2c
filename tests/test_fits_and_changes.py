"""Least-squares rates, cluster counts and report changes against NumPy and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from epizone.operators.cluster_counts import cluster_costs
from epizone.operators.expected import expected_rates
from epizone.plans import changes, queries

ROWS = ("location string, continent string, human_development_index double, gdp_per_capita double, "
        "population_density double, cases_per_thousand double")


@pytest.mark.parametrize("kind", ["free", "constant", "dependent", "all constant"])
def test_expected_rates_are_those_of_least_squares(spark, kind):
    random = np.random.default_rng(1)
    x = random.uniform(0.1, 1, (40, 3)) * [1, 50_000, 900]
    if kind != "free":
        x[:, 1] = 7.0 if "constant" in kind else x[:, 0] * 3 + x[:, 2] / 9
    if kind == "all constant":
        x[:] = 0.3
    y = x @ [40, 0.001, -0.02] + random.normal(size=40)
    rows = [(f"L{k}", "Asia", *map(float, v), float(r)) for k, (v, r) in enumerate(zip(x, y))]
    # Made-up rows that can't be used.
    bad = [("a", None, None, 1.0, 1.0, 1.0), ("b", None, 0.0, 1.0, 1.0, 1.0), ("c", None, 1.0, 1.0, 1.0, None),
           ("d", None, float("nan"), 1.0, 1.0, 1.0), ("e", None, 1.0, float("inf"), 1.0, 1.0)]
    found = {r.location: r for r in expected_rates(spark.createDataFrame(rows + bad, ROWS)).collect()}
    scaled = np.c_[np.ones(40), x / x.max(axis=0)]
    fitted = scaled @ np.linalg.lstsq(scaled, y, rcond=1e-10)[0]
    assert len(found) == 40 and abs(sum(r.difference for r in found.values())) < 1e-6
    assert [found[f"L{k}"].expected_rate for k in range(40)] == pytest.approx(fitted.tolist(), abs=1e-6)
    assert expected_rates(spark.createDataFrame(rows[:10], ROWS)).collect() == []


def groupings(items, most):
    """All ways to put the items into at most so many groups."""
    if not items:
        yield []
        return
    for rest in groupings(items[1:], most):
        for k, own in enumerate(rest):
            yield [*rest[:k], [items[0], *own], *rest[k + 1:]]
        if len(rest) < most:
            yield [[items[0]], *rest]


def test_cluster_costs_are_near_the_least_possible(spark):
    random = np.random.default_rng(6)
    points = random.uniform(0.1, 5, (8, 3))
    points[:, 2] = 2.0
    times = random.integers(1, 6, 8)
    rows = [(f"L{k}", "Asia", *map(float, p), 1.0) for k, p in enumerate(points) for _ in range(times[k])]
    found = cluster_costs(spark.createDataFrame(rows, ROWS)).orderBy("k").collect()
    all_rows = np.repeat(points, times, axis=0)
    scaled = points[:, :2] / all_rows[:, :2].std(axis=0, ddof=1)

    def cost(group):
        w, x = times[group], scaled[group]
        return w @ ((x - w @ x / w.sum()) ** 2).sum(axis=1)

    assert found[0].cost == pytest.approx(2 * (len(rows) - 1)) and found[0].explained == 0
    for k in range(2, 11):
        least = min(sum(cost(g) for g in groups) for groups in groupings(list(range(8)), k))
        assert least - 1e-9 <= found[k - 1].cost <= 1.25 * least + 1e-9
        assert found[k - 1].cost <= found[k - 2].cost
    assert [r.k for r in found] == list(range(1, 11)) and found[7].cost == pytest.approx(0, abs=1e-9)
    same = cluster_costs(spark.createDataFrame(rows[:1] * 20, ROWS)).collect()
    assert {(r.cost, r.explained) for r in same} == {(0.0, None)}


def test_changes_list_figures_of_either_reading(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    trusted = queries.trusted_input(spark, tables_dir)
    before = trusted.where("continent = 'Asia' or continent is null")
    after = trusted.where("continent = 'Europe' or continent is null")
    found = changes.refresh_changes(spark, before, after, str(tmp_path / "refined")).collect()
    counts = {r.row_key: (r.before, r.after) for r in found if r.report == "continent_stats"}
    assert counts["Asia"][0] > 0 and counts["Asia"][1] is None and counts["Europe"][0] is None
    total = next(r for r in found if r.measure == "total_records")
    assert (total.row_key, total.before, total.after) == (None, before.count(), after.count())
    assert len({(r.report, r.row_key, r.measure) for r in found}) == len(found)
    assert not [d.name for d in spark.catalog.listDatabases() if d.name.startswith("epizone_changes")]
    nothing = changes.refresh_changes(spark, before.limit(0), before.limit(0), str(tmp_path / "none"))
    assert nothing.collect() == []
