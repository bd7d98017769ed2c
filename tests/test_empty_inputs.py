"""Every named query runs on empty tables and returns no rows or only gated status rows."""

from __future__ import annotations

import inspect

import pytest

from epizone import config
from epizone.plans import queries as batch_queries
from epizone.streaming import queries as stream_queries

TABLES = {
    "case_reports": config.CASE_REPORTS_SCHEMA,
    "country_indicators": config.INDICATORS_SCHEMA,
    "indicator_updates": config.INDICATOR_UPDATES_SCHEMA,
    "report_requests": config.REPORT_REQUESTS_SCHEMA,
}


def _named_queries():
    for module in (batch_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                yield name, fn


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name,fn", list(_named_queries()), ids=lambda v: v if isinstance(v, str) else "")
def test_query_on_empty_tables(spark, empty_tables, name, fn):
    rows = fn(spark, empty_tables).collect()
    if name in ("refresh_cycle", "restart_after_stop", "validation_summary"):
        return
    if name == "numeric_summary" or name == "numeric_summary_latest":
        assert len(rows) == 1 and rows[0]["total_records"] == 0
        return
    if name == "report_freshness":
        assert len(rows) == 7 and all(r["lines"] == 0 for r in rows)
        return
    assert rows == [], name
