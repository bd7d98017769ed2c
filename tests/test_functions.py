"""Column expressions on hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from epizone.functions.parsing import coerce_numeric, parse_count, parse_report_date, per_capita_rate
from epizone.functions.records import json_records
from epizone.functions.stats import safe_corr


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_parse_count(spark, ansi):
    values = ["123", "123.0", " 123 ", "1.234.567", "NaN", "", None, "-5", "12.", ".5", "1e3",
              "00042", "7.25"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [123.0, 123.0, 123.0, None, None, None, None, None, None, None, None, 42.0, 7.25]


def test_parse_report_date(spark, ansi):
    values = ["2024/08/4", "2024/08/14", "2024/8/4", "2024-08-04", "2024/02/30", "n/a", None,
              "2024/02/29", "2023/02/29", " 2024/08/04", "2024/08/04 ", "2024/12/31"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_report_date("t")).collect()]
    assert got == [dt.date(2024, 8, 4), dt.date(2024, 8, 14), None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None, None, dt.date(2024, 12, 31)]


def test_per_capita_rate_zero_and_null_population(spark, ansi):
    df = spark.createDataFrame([(50.0, 1000.0), (5.0, 0.0), (5.0, None), (None, 10.0)],
                               "c double, p double")
    got = [r[0] for r in df.select(per_capita_rate("c", "p")).collect()]
    assert got == [50.0, None, None, None]


def test_coerce_numeric_maps_text_and_nan(spark, ansi):
    df = spark.createDataFrame([("99",), ("1000",), ("1.234.567",), ("NaN",), (None,)], "t string")
    got = [r[0] for r in df.select(coerce_numeric("t")).collect()]
    assert got == [99.0, 1000.0, None, None, None]


def test_safe_corr_one_row_and_constant(spark, ansi):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("b", 1.0, 2.0), ("b", 1.0, 3.0), ("c", 1.0, 2.0), ("c", 2.0, 4.0),
         ("c", 3.0, 6.0)], "g string, x double, y double")
    got = {r["g"]: r["c"] for r in df.groupBy("g").agg(safe_corr("x", "y").alias("c")).collect()}
    assert got["a"] is None and got["b"] is None
    assert got["c"] == pytest.approx(1.0)


def test_json_records_keep_nulls_and_text(spark):
    # Made-up report rows with a comma, a double quote, an apostrophe and accents.
    df = spark.createDataFrame(
        [('Saint "Q", Ré', None, 41128772.0, 5.0), ("O'Brien", "Asia", 1.5, None)],
        "location string, continent string, total_cases double, population double")
    records = [json.loads(r[0]) for r in json_records(df).collect()]
    assert list(records[0]) == ["location", "continent", "total_cases", "population"]
    assert records[0]["location"] == 'Saint "Q", Ré' and records[0]["continent"] is None
    assert float(records[0]["total_cases"]) == 41128772.0
    assert records[1]["population"] is None and records[1]["location"] == "O'Brien"


def test_utc_hour_ignores_session_time_zone(spark):
    from epizone.functions.parsing import utc_hour

    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 13, 59, 59, 999999),)], "t timestamp")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(utc_hour("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = df.select(F.unix_seconds("t")).first()[0] // 3600 * 3600
    assert got == expected
