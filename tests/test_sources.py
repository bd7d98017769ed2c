"""Small sources, sinks and helpers: CSV scans, snapshots, SQL over a view, ordering."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql.types import StructType

from epizone.operators import reports
from epizone.sources import catalog, files


def test_csv_scan_infers_or_takes_a_schema(spark, tmp_path):
    # Made-up indicator rows; the second has an empty cell.
    path = tmp_path / "in.csv"
    path.write_text('location,population,gdp\n"Saint ""Q"", Re",1000.0,5\nLorem,,\n',
                    encoding="utf-8")
    inferred = files.csv_scan(spark, str(path))
    assert dict(inferred.dtypes)["population"] == "double"
    declared = files.csv_scan(spark, str(path), spark.createDataFrame(
        [], "location string, population double, gdp string").schema)
    rows = {r["location"]: r for r in declared.collect()}
    assert rows['Saint "Q", Re']["gdp"] == "5" and rows["Lorem"]["population"] is None


def test_snapshot_and_report_sink_write_one_file(spark, tmp_path):
    df = spark.createDataFrame([(i, f"  v{i} ") for i in range(20)], "k int, v string")
    snap = files.land_raw_table(df.repartition(4), str(tmp_path / "snap"))
    assert len(glob.glob(f"{snap}/part-*")) == 1
    back = files.read_report_csv(spark, snap, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    ordered = reports.sort_report(df, [("k", True)])
    out = files.csv_report_sink(ordered, str(tmp_path / "report"))
    assert [r["k"] for r in files.read_report_csv(spark, out, df.schema).collect()] == \
        list(range(19, -1, -1))


def test_sql_over_view_and_row_count(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), (None, 5.0)], "continent string, x double")
    out = catalog.sql_over_view(df, "epizone_test_view",
                                "SELECT continent, avg(x) AS m FROM epizone_test_view "
                                "GROUP BY continent ORDER BY m")
    assert [tuple(r) for r in out.collect()] == [("A", 2.0), (None, 5.0)]
    assert reports.row_count(df) == 3
    df.unpersist()


def test_sort_report_puts_nulls_last_when_descending(spark):
    df = spark.createDataFrame([("a", None), ("b", 0.5), ("c", -0.2)], "k string, c double")
    assert [r["k"] for r in reports.sort_report(df, [("c", True)]).collect()] == ["b", "c", "a"]


def test_landing_follows_the_header_and_keeps_the_old_copy(spark, tmp_path):
    # A made-up source with its columns in another order, then one with a broken line.
    source, raw = tmp_path / "source.csv", str(tmp_path / "raw")
    source.write_text("continent,location\nAsia,Japan\n")
    files.land_raw_file(spark, str(source), raw, ["location", "continent"])
    schema = "location string, continent string"
    wanted = StructType.fromDDL(schema)

    def read():
        return [tuple(r) for r in files.csv_scan(spark, raw, wanted).collect()]

    assert read() == [("Japan", "Asia")]
    source.write_text("continent,location\nAsia,Japan\nEurope,Spain,17,8\n")
    with pytest.raises(Exception):
        files.land_raw_file(spark, str(source), raw, ["location", "continent"])
    assert read() == [("Japan", "Asia")]


def test_only_files_with_line_breaks_in_cells_are_read_whole(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('a,b\n1,"x ""y"" z"\n2,\n')
    (tmp_path / "broken.csv").write_text('a,b\n3,"x\ny"\n')
    found = files.files_by_header(spark, str(tmp_path))
    assert {plain: [f.rsplit("/", 1)[1] for f in paths] for (_, plain), paths in found.items()} == {
        True: ["plain.csv"], False: ["broken.csv"]}
    schema = spark.createDataFrame([], "a int, b string").schema
    assert sorted(map(tuple, files.csv_scan(spark, str(tmp_path), schema).collect())) == [
        (1, 'x "y" z'), (2, None), (3, "x\ny")]


def test_landing_leaves_no_second_copy(spark, tmp_path, monkeypatch):
    (tmp_path / "in.csv").write_text("a,b\n1,x\n2,y\n")
    aside = str(tmp_path / "aside")
    monkeypatch.setattr(files, "fresh_dir", lambda *_: aside)
    files.land_raw_file(spark, str(tmp_path / "in.csv"), str(tmp_path / "raw"), ["a", "b"])
    assert spark.read.schema("a string, b string").parquet(aside).count() == 0


def test_equal_rows_are_sent_once_to_the_only_partition(spark):
    rows = spark.createDataFrame([("a", 1.5)] * 500 + [("b", None)] * 2, "k string, v double")
    one = files.in_one_partition(rows)
    assert one.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, one.collect()), key=str) == [("a", 1.5)] * 500 + [("b", None)] * 2
