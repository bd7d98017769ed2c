"""Operators on small hand-made tables, including NULLs, ties and repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epizone import config
from epizone.operators import dedupe, joins, reports
from epizone.plans.trusted import trusted_rows

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def _cases(spark, rows):
    # Case lines made up for the tests; unspecified columns take the defaults below.
    full = []
    for r in rows:
        base = dict(fetch_id=1, row_no=1, fetched_at=TS, iso_code="AAA", continent="Decoy",
                    location="X", last_updated_date="2024/01/1", total_cases="10",
                    new_cases=None, total_deaths="1", new_deaths=None,
                    total_cases_per_million=None, total_deaths_per_million=None, remarks=None)
        base.update(r)
        full.append(tuple(base[c] for c in config.CASE_COLUMNS))
    return spark.createDataFrame(full, config.CASE_REPORTS_SCHEMA)


def _dims(spark, rows):
    # Indicator rows made up for the tests; unspecified columns are NULL.
    full = []
    for r in rows:
        base = {c: None for c in config.INDICATORS_SCHEMA.fieldNames()}
        base.update(r)
        full.append(tuple(base[c] for c in config.INDICATORS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, config.INDICATORS_SCHEMA)


def test_trusted_join_is_exact_text(spark):
    cases = _cases(spark, [{"location": "Valoria"}, {"location": "VALORIA", "row_no": 2},
                           {"location": "Valoria ", "row_no": 3},
                           {"location": "Zero", "row_no": 4}])
    dims = _dims(spark, [{"location": "Valoria", "continent": "Europe", "population": 1000.0},
                         {"location": "Zero", "continent": "Asia", "population": 0.0}])
    rows = {r["row_no"]: r for r in trusted_rows(cases, dims).collect()}
    assert rows[1]["continent"] == "Europe" and rows[1]["cases_per_thousand"] == 10.0
    assert rows[2]["continent"] is None and rows[2]["cases_per_thousand"] is None
    assert rows[3]["continent"] is None
    assert rows[4]["continent"] == "Asia" and rows[4]["cases_per_thousand"] is None
    assert trusted_rows(cases, dims).columns == list(config.TRUSTED_COLUMNS)


def test_checked_broadcast_falls_back_for_large_sides(spark):
    small = spark.range(5)
    assert "broadcast" in str(joins.checked_broadcast(small, 10)._jdf.queryExecution().logical())
    assert joins.checked_broadcast(small, 3) is small


def test_group_counts_drops_null_group_and_orders(spark):
    df = spark.createDataFrame([("A",), ("B",), ("B",), (None,), (None,), (None,)], "continent string")
    assert [tuple(r) for r in reports.group_counts(df).collect()] == [("B", 2), ("A", 1)]


def test_group_totals_keep_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, None, None), ("A", None, None, 2.0)],
                               "continent string, total_cases double, total_deaths double, "
                               "cases_per_thousand double")
    got = {r["continent"]: r for r in reports.group_totals(df).collect()}
    assert got[None]["total_cases"] == 1.0 and got[None]["avg_cases_per_thousand"] is None
    assert got["A"]["total_cases"] is None and got["A"]["avg_cases_per_thousand"] == 2.0


def test_top_k_ties_and_short_input(spark):
    rows = [(f"L{i:02d}", "A", float(100 - i), 1.0, 1.0) for i in range(9)]
    rows += [("Zed", "A", 91.0, 1.0, 1.0), ("Abe", "A", 91.0, 1.0, 1.0), ("Nul", "A", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "location string, continent string, total_cases double, "
                                     "population double, cases_per_thousand double")
    top = [r["location"] for r in reports.top_k(df).collect()]
    assert len(top) == 10 and top[-1] == "Abe" and "Nul" not in top
    assert len(reports.top_k(df.limit(3)).collect()) <= 3


def test_top_k_per_group_ranks_without_gaps(spark):
    rows = [("A", f"a{i}", float(i % 4)) for i in range(15)] + [("B", "b1", 1.0), (None, "n", 9.0)]
    df = spark.createDataFrame(rows, "continent string, location string, total_cases double")
    got = reports.top_k_per_group(df).collect()
    ranks_a = [r["rank"] for r in sorted(got, key=lambda r: r["rank"]) if r["continent"] == "A"]
    assert ranks_a == list(range(1, 11))
    assert {r["continent"] for r in got} == {"A", "B"}


def test_band_summary_has_no_empty_bands(spark):
    df = spark.createDataFrame([(0.9, 1.0, 2.0), (0.95, 3.0, None), (None, 5.0, 5.0)],
                               "human_development_index double, cases_per_thousand double, "
                               "total_deaths_per_million double")
    got = reports.band_summary(df).collect()
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [("Very High HDI (≥0.8)", 2, 2.0, 2.0)]


def test_first_wins_and_newest_wins(spark):
    df = spark.createDataFrame([(2, 1, "A", 1.0), (1, 5, "A", 2.0), (1, 3, "A", 3.0),
                                (1, 1, None, 4.0), (3, 1, "B", 5.0)],
                               "batch_id long, row_no long, location string, v double")
    got = {r["location"]: r["v"] for r in dedupe.dedupe_first_wins(df).collect()}
    assert got == {"A": 3.0, "B": 5.0}
    later = dt.datetime(2024, 1, 2)
    lines = spark.createDataFrame([(1, 1, TS, "A", 1.0), (2, 1, later, "A", 2.0),
                                   (3, 2, later, "A", 3.0), (3, 1, later, "A", 4.0)],
                                  "fetch_id long, row_no long, fetched_at timestamp, "
                                  "location string, v double")
    assert dedupe.latest_per_key(lines).collect()[0]["v"] == 4.0


def test_insert_if_absent_keeps_repeats_and_rejects_null(spark):
    incoming = spark.createDataFrame([("A", 1), ("N", 2), ("N", 3), (None, 4), ("a", 5)],
                                     "location string, v int")
    existing = spark.createDataFrame([("A",)], "location string")
    got = sorted(r["v"] for r in joins.insert_if_absent(incoming, existing).collect())
    assert got == [2, 3, 5]


def test_frame_level_wrappers(spark):
    from epizone.operators import transforms

    df = spark.createDataFrame([("2024/08/4", "99", 5.0, "Asia", "AAA"),
                                ("2024-08-04", "1000", 0.0, None, None)],
                               "last_updated_date string, total_cases string, population double, "
                               "continent string, iso_code string")
    parsed = transforms.parse_date(df)
    assert [r[0] for r in parsed.select("last_updated_date").collect()] == [
        dt.date(2024, 8, 4), None]
    numbers = transforms.coerce_numeric_columns(parsed, ["total_cases", "missing"])
    assert numbers.agg(F.max("total_cases")).first()[0] == 1000.0
    rated = transforms.add_per_capita_rate(numbers)
    assert [r[0] for r in rated.select("cases_per_thousand").collect()] == [19800.0, None]
    assert transforms.drop_if_present(df).columns == ["last_updated_date", "total_cases",
                                                      "population"]
    picked = transforms.select_available(df, ["total_cases", ("total_deaths", "population")])
    assert picked.columns == ["total_cases", "population"]
    assert transforms.filter_not_null(df, ["continent"]).count() == 1
