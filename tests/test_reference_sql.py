"""Every named query that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from epizone.plans import queries as batch_queries
from epizone.plans.reference_sql import REFERENCE_SQL
from epizone.streaming import queries as stream_queries
from tests.compare import assert_same_rows, duck_rows


def _query(name):
    for module in (batch_queries, stream_queries):
        if hasattr(module, name):
            return getattr(module, name)
    return None


# Queries with SQL whose inputs are built elsewhere (stand-ins) are compared there.
CHECKED = sorted(name for name in REFERENCE_SQL if _query(name) is not None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    got = _query(name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, REFERENCE_SQL[name])
    assert got.columns == cols, f"{name}: columns {got.columns} vs {cols}"
    assert_same_rows([tuple(r) for r in got.collect()], expected, name)


@pytest.mark.parametrize("name", ["build_trusted", "correlation_analysis", "late_reports",
                                  "numeric_summary_latest", "quarantine_bad_reports",
                                  "unmatched_locations"])
def test_same_rows_with_ansi_off(spark, data_root, name):
    tables_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = [tuple(r) for r in _query(name)(spark, tables_dir).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    _, expected = duck_rows(tables_dir, REFERENCE_SQL[name])
    assert_same_rows(got, expected, name)
