"""Tables of published folders: landing changed layouts, appends, and merging small files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from epizone import config
from epizone.sources import files, live

SCHEMA = config.schema_of("location string, total_cases double, continent string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up files: the second names its columns in another order, the third lacks one.
    folder = tmp_path / "in put"
    folder.mkdir()
    (folder / "a.csv").write_text("location,continent\nFrance,Europe\n", encoding="utf-8")
    (folder / "b.csv").write_text('continent,note,location\r\nAfrica,"x\ny","Le ""Q"", Z"\r\n', encoding="utf-8")
    (folder / "c.csv").write_text("location\n Peru \n", encoding="utf-8")
    schema = config.schema_of("location string, continent string")
    found = files.csv_scan(spark, str(folder), schema, absent="null")
    assert rows_of(found) == [(" Peru ", None), ("France", "Europe"), ('Le "Q", Z', "Africa")]
    with pytest.raises(ValueError, match="continent"):
        files.csv_scan(spark, str(folder), schema)


def test_merging_small_files_keeps_every_row_once(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "table")
    assert live.compact(spark, root, SCHEMA) == [] and live.read_live(spark, root, SCHEMA).count() == 0
    expected = []
    for k in range(4):
        rows = [(f"L{k}", float(k), "Asia"), ("same", None, None), ("same", None, ""), ("x", 1.0, f"C{k % 2}")]
        live.append_rows(spark.createDataFrame(rows, SCHEMA).repartition(2), root)
        expected += [(a, b, c or None) for a, b, c in rows]
    expected = sorted(expected, key=str)
    before = live.data_files(spark, root).count()
    assert rows_of(live.read_live(spark, root, SCHEMA)) == expected

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(live, "publish", stop)
        with pytest.raises(RuntimeError):
            live.compact(spark, root, SCHEMA)
    assert rows_of(live.read_live(spark, root, SCHEMA)) == expected
    assert len(live.compact(spark, root, SCHEMA)) == 4
    assert live.data_files(spark, root).count() == 4 < before
    assert rows_of(live.read_live(spark, root, SCHEMA)) == expected
    assert live.compact(spark, root, SCHEMA) == []


def test_appends_and_merges_do_not_sort_rows_by_folder(spark, tmp_path, monkeypatch):
    root, writes, write = str(tmp_path / "table"), [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if "/part=" in path:
            writes.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 0)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    for continent in ("Asia", "Africa"):
        live.append_rows(spark.createDataFrame([("x", 1.0, continent)], SCHEMA), root)
    assert len(live.compact(spark, root, SCHEMA)) == 2
    assert writes == [True] * 3
