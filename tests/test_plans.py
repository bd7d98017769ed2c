"""Physical plans: the strategies the queries rely on at scale."""

from __future__ import annotations

import pytest

from epizone.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_trusted_rows_are_one_map_stage_with_a_broadcast_dimension(spark, tables_dir):
    plan = _plan(q.trusted_input(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_countries_is_a_top_k(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(q.top_countries(spark, tables_dir))


def test_top_per_continent_limits_before_the_shuffle(spark, tables_dir):
    plan = q.top_countries_per_continent(spark, tables_dir)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reports_read_only_the_columns_they_use(spark, tables_dir):
    plan = _plan(q.continent_stats(spark, tables_dir))
    assert "remarks" not in plan and "total_cases" not in plan
    latest = _plan(q.continent_stats_latest(spark, tables_dir))
    assert "remarks" not in latest and "iso_code" not in latest


def test_aggregates_combine_map_side(spark, tables_dir):
    for name in ("latest_report_per_location", "location_history", "unmatched_locations",
                 "correlation_analysis"):
        plan = _plan(getattr(q, name)(spark, tables_dir))
        assert plan.count("Aggregate") >= 2, name


def test_newest_row_uses_a_broadcast_filter(spark, tables_dir):
    plan = _plan(q.latest_report_per_location(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
