"""Pipelines and sinks: trusted layout, refined gates, catalog tables, CSV round trips, refresh."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from epizone import config
from epizone.plans import queries, refined, refresh, trusted
from epizone.sources import catalog, files, tables


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    tables_dir = f"{data_root}/sf0.001"
    root = tmp_path_factory.mktemp("zones")
    build = trusted.build_trusted(
        spark, f"{tables_dir}/case_reports.parquet", f"{tables_dir}/country_indicators.parquet",
        str(root / "trusted"), str(root / "summary"), source_format="parquet")
    return tables_dir, root, build


def test_trusted_layout_keeps_null_continent(spark, built):
    _, root, build = built
    folders = {os.path.basename(p) for p in glob.glob(f"{build.trusted_path}/continent=*")}
    assert "continent=__HIVE_DEFAULT_PARTITION__" in folders
    back = trusted.read_trusted(spark, build.trusted_path)
    assert back.where(F.col("continent") == "").count() == 0
    assert back.where(F.col("continent").isNull()).count() > 0
    summary = spark.read.parquet(build.summary_path)
    assert summary.columns == ["continent", "total_cases", "total_deaths", "avg_cases_per_thousand"]


def test_refined_writes_single_files_and_gates(spark, built, tmp_path):
    _, _, build = built
    result = refined.build_refined(spark, build.trusted_path, str(tmp_path / "refined"))
    status = {r["report"]: (r["written"], r["rows"]) for r in result.status.collect()}
    assert set(status) == set(config.REPORT_NAMES) and result.skipped == []
    for name in config.REPORT_NAMES:
        parts = glob.glob(f"{refined.report_path(str(tmp_path / 'refined'), name)}/part-*")
        assert len(parts) == 1, name
    ordered = files.read_report_csv(
        spark, refined.report_path(str(tmp_path / "refined"), "continent_stats"),
        refined.REPORT_SCHEMAS["continent_stats"]).collect()
    counts = [r["countries"] for r in ordered]
    assert counts == sorted(counts, reverse=True)


def test_refined_skips_missing_columns_and_keeps_old_files(spark, built, tmp_path):
    _, _, build = built
    out = str(tmp_path / "refined")
    refined.build_refined(spark, build.trusted_path, out)
    before = glob.glob(f"{refined.report_path(out, 'hdi_analysis')}/part-*")
    narrow = trusted.read_trusted(spark, build.trusted_path).drop("total_deaths_per_million")
    status = refined.write_reports(spark, narrow, out)
    skipped = {name for name, written, _ in status if not written}
    assert skipped == {"hdi_analysis"}
    assert glob.glob(f"{refined.report_path(out, 'hdi_analysis')}/part-*") == before


def test_refined_empty_input_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], config.TRUSTED_SCHEMA)
    empty.write.partitionBy("continent").parquet(str(tmp_path / "trusted"))
    result = refined.build_refined(spark, str(tmp_path / "trusted"), str(tmp_path / "refined"))
    assert result.status.count() == 0 and not os.path.exists(tmp_path / "refined")


def test_few_valid_rows_skip_both_cluster_reports(spark, built, tmp_path):
    _, _, build = built
    few = trusted.read_trusted(spark, build.trusted_path).where(
        F.col("human_development_index").isNotNull()).limit(10)
    status = {n: w for n, w, _ in refined.write_reports(spark, few, str(tmp_path / "r"))}
    assert status["clusters"] is False and status["cluster_summary"] is False


def test_catalog_tables_refresh_and_fetch_cap(spark, tmp_path):
    db = "epizone_test_reports"
    path = str(tmp_path / "clusters")
    schema = refined.REPORT_SCHEMAS["clusters"]
    rows = [(f"L{i}", None, i % 4, 0.5, 100.0, 1.0) for i in range(1001)]
    files.csv_write(spark.createDataFrame(rows, schema), path, single_file=True)
    catalog.register_report_table(spark, db, "clusters", schema, path)
    assert catalog.fetch_report(spark, db, "clusters").count() == 1000
    files.csv_write(spark.createDataFrame(rows[:5], schema), path, single_file=True)
    catalog.register_report_table(spark, db, "clusters", schema, path)
    assert catalog.fetch_report(spark, db, "clusters").count() == 5
    with pytest.raises(ValueError) as err:
        catalog.fetch_report(spark, db, "Clusters")
    assert str(sorted(config.REPORT_NAMES)) in str(err.value)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up report rows with commas, quotes, spaces, accents, a newline and NULLs.
    rows = [('Saint "Q", Ré', "Very High HDI (≥0.8)"), ("  padded ", None), ("line\nbreak", ""),
            ("x" * 150, "Low HDI (<0.55)")]
    df = spark.createDataFrame(rows, "location string, hdi_category string")
    path = str(tmp_path / "r")
    files.csv_write(df, path, single_file=True)
    files.csv_write(df, path, single_file=True)
    back = files.read_report_csv(spark, path, df.schema).collect()
    got = {r["location"]: r["hdi_category"] for r in back}
    assert got['Saint "Q", Ré'] == "Very High HDI (≥0.8)" and got["  padded "] is None
    assert got["line\nbreak"] in ("", None) and len(back) == 4
    assert len(glob.glob(f"{path}/part-*")) == 1


def test_refresh_publishes_only_complete_runs(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    sources = refresh.RefreshSources(cases=f"{tables_dir}/case_reports.parquet",
                                     cases_format="parquet",
                                     indicators=tables.read_country_indicators(spark, tables_dir))
    root = str(tmp_path / "refresh")
    done = refresh.RefreshRun(root=root)
    log = refresh.run_refresh(spark, done, sources)
    assert refresh.current_run(spark, root) == done.base and log[-1][2:4] == ("publish", "done")
    stopped = refresh.RefreshRun(root=root)
    refresh.run_refresh(spark, stopped, sources, stop_after="build_trusted")
    assert refresh.current_run(spark, root) == done.base
    resumed = refresh.run_refresh(spark, stopped, sources, attempt=2)
    assert [s for _, _, _, s, _ in resumed[:3]] == ["already_done"] * 3
    assert refresh.current_run(spark, root) == stopped.base
    broken = refresh.RefreshSources(cases=str(tmp_path / "missing"), cases_format="csv",
                                    indicators=sources.indicators)
    failed = refresh.run_refresh(spark, refresh.RefreshRun(root=root), broken)
    assert failed[-1][2:4] == ("land_cases", "failed")
    assert refresh.current_run(spark, root) == stopped.base


def test_batch_entry_points(spark, data_root, tmp_path, capsys):
    tables_dir = f"{data_root}/sf0.001"
    trusted.main(["--cases", f"{tables_dir}/case_reports.parquet",
                  "--indicators", f"{tables_dir}/country_indicators.parquet",
                  "--trusted", str(tmp_path / "t"), "--summary", str(tmp_path / "s"),
                  "--format", "parquet"])
    assert trusted.read_trusted(spark, str(tmp_path / "t")).count() == \
        tables.read_case_reports(spark, tables_dir).count()
    refined.main(["--trusted", str(tmp_path / "t"), "--refined", str(tmp_path / "r")])
    assert capsys.readouterr().out.strip() == ""
    assert glob.glob(str(tmp_path / "r" / "advanced" / "clusters" / "part-*"))


def test_json_records_parse_back_to_the_report(spark, data_root):
    import json

    tables_dir = f"{data_root}/odd"
    records = [json.loads(r["record"]) for r in queries.report_json_records(spark, tables_dir).collect()]
    report = queries.top_countries(spark, tables_dir).collect()
    assert all(list(rec) == ["location", "continent", "total_cases", "population",
                             "cases_per_thousand"] for rec in records)

    def back(rec):
        def num(v):
            return None if v is None else float(v)
        return (rec["location"], rec["continent"], num(rec["total_cases"]),
                num(rec["population"]), num(rec["cases_per_thousand"]))

    assert sorted(map(back, records), key=repr) == sorted((tuple(r) for r in report), key=repr)


def test_registered_tables_have_the_report_widths(spark, data_root):
    got = {r["table_name"]: (r["columns"], r["rows"])
           for r in queries.register_report_tables(spark, f"{data_root}/sf0.001").collect()}
    widths = {"continent_stats": 2, "numeric_summary": 9, "top_countries": 5,
              "correlation_analysis": 7, "hdi_analysis": 4, "clusters": 6, "cluster_summary": 6}
    assert {k: v[0] for k, v in got.items()} == widths
    assert got["numeric_summary"][1] == 1 and got["top_countries"][1] == 10


def test_partitioned_sink_options_keep_rows(spark, tmp_path):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else f"C{i % 3}") for i in range(50)],
                               "v int, continent string")
    for name, kwargs in (("plain", {}), ("balanced", {"balance_files": True}),
                         ("fixed", {"tasks": 3})):
        path = str(tmp_path / name)
        files.partitioned_parquet_sink(df, path, **kwargs)
        back = files.parquet_scan(spark, path, df.schema)
        assert sorted(tuple(r) for r in back.select("v", "continent").collect()) == \
            sorted(tuple(r) for r in df.collect())
