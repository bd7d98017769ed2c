"""Queries without reference SQL, checked against brute force or their own definitions."""

from __future__ import annotations

import json

import pytest

from epizone.plans import queries as q
from epizone.sources import tables
from tests.compare import duck_rows

VALID = {"continent_stats", "numeric_summary", "top_countries", "correlation_analysis",
         "hdi_analysis", "clusters", "cluster_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = {r["continent"]: r["locations"]
           for r in q.approx_locations_per_continent(spark, tables_dir).collect()}
    _, exact = duck_rows(tables_dir, """
        SELECT d.continent, count(DISTINCT c.location)
        FROM case_reports c LEFT JOIN country_indicators d ON c.location = d.location
        GROUP BY 1""")
    assert set(got) == {c for c, _ in exact}
    for continent, n in exact:
        assert abs(got[continent] - n) <= 0.05 * n, continent


def _answer(body, event_table):
    """Plain statement of the answering rules, for comparison."""
    try:
        payload = json.loads(body or "{}")
    except ValueError:
        return (None, 400, "malformed")
    if not isinstance(payload, dict):
        return (None, 400, "malformed")
    name = payload.get("table")
    if not name and event_table:
        name = event_table
    if isinstance(name, str) and name in VALID:
        return (name, 200, None)
    return (None, 400, "invalid_table")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_served_answers_match_the_rules(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    rows = tables.read_report_requests(spark, tables_dir).collect()
    expected = sorted(((r["request_id"],) + _answer(r["body"], r["event_table"]) for r in rows),
                      key=repr)
    got = sorted((tuple(r) for r in q.serve_report_requests(spark, tables_dir).collect()), key=repr)
    assert got == expected


def test_fetched_report_rows_come_from_the_report(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    fetched = [tuple(r) for r in q.fetch_report(spark, tables_dir).collect()]
    report = [tuple(r) for r in q.clusters(spark, tables_dir).select(
        "location", "continent", "human_development_index", "gdp_per_capita",
        "cases_per_thousand").collect()]
    assert len(fetched) == min(1000, len(report))
    pool = {}
    for r in report:
        pool[r] = pool.get(r, 0) + 1
    for r in fetched:
        key = (r[0], r[1], r[3], r[4], r[5])
        assert pool.get(key, 0) > 0
        pool[key] -= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cluster_reports_add_up(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    clusters = q.clusters(spark, tables_dir)
    summary = q.cluster_summary(spark, tables_dir).collect()
    centres = q.cluster_centres(spark, tables_dir).collect()
    scaled = q.scaled_features(spark, tables_dir)
    n = scaled.count()
    assert clusters.count() == n
    assert sum(r["countries"] for r in summary) == n
    assert sum(r["rows"] for r in centres) == n
    assert {r["cluster"] for r in summary} <= {0, 1, 2, 3}
