"""What a single task holds or reads: its share of the rows, not a whole split, file or feed."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from epizone import config
from epizone.operators import history
from epizone.operators.dedupe import dedupe_lines
from epizone.plans import queries, refined
from epizone.session import rows_unsorted
from epizone.sources import catalog, files
from epizone.streaming import core, jobs
from epizone.streaming import queries as streams


@pytest.fixture
def cases(spark, tmp_path):
    """Made-up lines of three files fetched in two months; the first came twice."""
    rows = [(f, 1, datetime(2024, month, 3, tzinfo=UTC), None, None, "Aland", *[None] * 8)
            for f, month in ((1, 1), (1, 1), (2, 1), (3, 2))]
    path = str(tmp_path / "cases")
    spark.createDataFrame(rows, config.CASE_REPORTS_SCHEMA).write.parquet(path)
    return spark.read.schema(config.CASE_REPORTS_SCHEMA).parquet(path)


def nothing_grouped_before_the_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_report_tables_are_read_in_parts_unless_cells_hold_line_breaks(spark, tmp_path):
    path, db = str(tmp_path / "report"), "reports_in_parts"
    for text, whole in (("x", "false"), ("x\ny", "true"), ("z", "false")):
        rows = spark.createDataFrame([(text, 1)], "k string, n int")
        files.csv_write(rows, path, single_file=True)
        table = catalog.register_report_table(spark, db, "broken_lines", rows.schema, path)
        assert [tuple(r) for r in spark.table(table).collect()] == [(text, 1)]
        assert f"multiLine={whole}" in str(spark.sql(f"DESCRIBE EXTENDED {table}").collect())


def test_report_rows_are_counted_without_reading_the_report(spark, tmp_path, monkeypatch):
    # Made-up names with a line break, for which one task would have to read the whole file.
    rows = [(f"Two\nlines {i % 20}", "Asia", 0.5 + i % 20 / 50, 100.0 + i % 20, 9.0, i / 7) for i in range(60)]
    trusted = spark.createDataFrame(rows, "location string, continent string, human_development_index "
                                    "double, gdp_per_capita double, population_density double, "
                                    "cases_per_thousand double")
    monkeypatch.setattr(files, "read_report_csv", None)
    assert refined.write_reports(spark, trusted, str(tmp_path), ("clusters", "cluster_summary")) == [
        ("clusters", True, 60), ("cluster_summary", True, 4)]
    assert files.csv_write(trusted.limit(0), str(tmp_path / "none"), single_file=True) == 0


def test_one_partition_gets_rows_that_differ_in_the_last_column_as_lists(spark, monkeypatch):
    rows = spark.range(3000).selectExpr("concat('k', id % 3) AS k", "IF(id < 9, NULL, id / 7) AS v")
    sent, deal = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, n: sent.append(df.count()) or deal(df, n))
    one = files.in_one_partition(rows)
    assert one.rdd.getNumPartitions() == 1
    assert one.exceptAll(rows).count() == rows.exceptAll(one).count() == 0
    assert sent[0] <= 3 * (1 + int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_lines_are_dealt_out_before_copies_are_dropped(cases):
    assert dedupe_lines(cases).count() == 3
    assert nothing_grouped_before_the_shuffle(dedupe_lines(cases))


def test_each_refresh_reads_its_own_period(spark, cases):
    steps = [(str(first), rows) for first, rows in queries._by_period(spark, cases)]
    assert [(first, rows.count()) for first, rows in steps] == [("2024-01-01", 3), ("2024-02-01", 1)]
    for _, rows in steps:
        assert "PartitionFilters: [isnotnull(first" in rows._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_are_kept_without_stream_state(spark, cases, tmp_path):
    stream = core.file_stream(spark, str(tmp_path / "cases"), config.CASE_REPORTS_SCHEMA)
    core.run_to_end(jobs.start_latest_per_location(stream, str(tmp_path / "out"), str(tmp_path / "ck")))
    assert [r.fetch_id for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [3]
    assert not (tmp_path / "ck" / "state").exists()


def test_files_are_profiled_in_tasks_of_limited_size(cases, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 2)
    profile = history.fetch_profile(cases.union(cases.where("fetch_id = 2").selectExpr(
        "fetch_id", "row_no + 1 AS row_no", *cases.columns[2:])))
    assert profile.rdd.getNumPartitions() == 3
    found = [(r.fetch_id, r.lines, r.copies, r.locations, r.twice_listed) for r in profile.collect()]
    assert sorted(found) == [(1, 1, 2, 1, 0), (2, 2, 1, 1, 1), (3, 1, 1, 1, 0)]


def write_sorts(spark) -> bool:
    """Whether a write into folders, started now, would sort its rows by folder."""
    spark.sql("CREATE TABLE IF NOT EXISTS sorted_writes (v long, k long) USING parquet PARTITIONED BY (k)")
    plan = spark.sql("EXPLAIN INSERT INTO sorted_writes SELECT id, id % 3 FROM range(9)").first()[0]
    assert "InsertInto" in plan
    return "Sort [" in plan


def test_streamed_rows_are_not_sorted_by_folder(spark, cases, tmp_path, monkeypatch):
    cases.write.parquet(str(tmp_path / "case_reports.parquet"))
    spark.createDataFrame([], config.INDICATORS_SCHEMA).write.parquet(
        str(tmp_path / "country_indicators.parquet"))
    sorts, run = [], core.run_to_end
    monkeypatch.setattr(core, "run_to_end", lambda query: sorts.append(write_sorts(spark)) or run(query))
    assert streams.stream_trusted_rows(spark, str(tmp_path)).count() == 4
    assert sorts == [False] and write_sorts(spark)


def test_rows_in_more_folders_than_may_be_open_are_all_written(spark, tmp_path):
    with rows_unsorted(spark):
        spark.range(0, 1000, 1, 2).selectExpr("id", "id % 100 AS k").write.partitionBy("k").parquet(
            str(tmp_path / "many"))
    back = spark.read.parquet(str(tmp_path / "many"))
    assert back.where("id % 100 = k").select("id").distinct().count() == back.count() == 1000
