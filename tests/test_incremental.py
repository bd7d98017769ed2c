"""Results kept up to date from new files only equal those of a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epizone.operators import reports
from epizone.plans import incremental, queries
from epizone.plans.changes import figures
from epizone.plans.trusted import continent_summary, trusted_rows
from epizone.sources import intake, tables
from tests.compare import assert_same_rows


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def rebuilt(trusted):
    """All figures of the refreshed reports, computed from every row."""
    top = reports.top_k(trusted, tie_break=("location", "fetch_id", "row_no")).collect()
    places = [(str(k + 1), r.total_cases, r.population, r.cases_per_thousand) for k, r in enumerate(top)]
    made = {"trusted_continent_summary": continent_summary(trusted),
            "continent_stats": reports.group_counts(trusted),
            "numeric_summary": reports.numeric_summary(trusted),
            "top_countries": trusted.sparkSession.createDataFrame(
                places, "place string, total_cases double, population double, cases_per_thousand double"),
            "correlation_analysis": reports.group_correlations(trusted),
            "hdi_analysis": reports.band_summary(trusted)}
    return [r for name, df in made.items() for r in rows_of(figures(
        df, name, incremental.REFRESHED[name], [c for c in df.columns if c != incremental.REFRESHED[name]]))]


def reported(spark, state):
    found = incremental.report_figures(spark, {state: None})
    return rows_of(found.drop("month"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_reports_equal_a_rebuild(spark, data_root, tmp_path, folder):
    cases = tables.read_case_reports(spark, f"{data_root}/{folder}")
    indicators = tables.read_country_indicators(spark, f"{data_root}/{folder}")
    root, part = str(tmp_path / "state"), F.pmod("fetch_id", F.lit(3))
    for k in (1, 0, 2):
        # Files of earlier runs are offered again and must not count twice.
        offered = cases.where(part.isin([1, k]))
        state = incremental.refresh_reports(offered, indicators, root)
        held = cases.where(part.isin([1, 0, 2][:(1, 0, 2).index(k) + 1]))
        assert_same_rows(reported(spark, state), rebuilt(trusted_rows(held, indicators)), f"after {k}")
    assert incremental.refresh_reports(cases, indicators, root) is None
    assert intake.state_folder(spark, root) == state


def test_corrected_indicators_count_for_earlier_rows(spark, data_root, tmp_path):
    cases = tables.read_case_reports(spark, f"{data_root}/sf0.001")
    indicators = tables.read_country_indicators(spark, f"{data_root}/sf0.001")
    corrected = indicators.withColumn("population", F.col("population") * 2)
    root, even = str(tmp_path / "state"), F.col("fetch_id") % 2 == 0
    incremental.refresh_reports(cases.where(even), indicators, root)
    state = incremental.refresh_reports(cases, corrected, root)
    assert_same_rows(reported(spark, state), rebuilt(trusted_rows(cases, corrected)))


def test_spread_of_joined_sums(spark):
    # Made-up counts: one location in both halves, one in the first only, one never counted.
    halves = [[("a", 1e9), ("a", 1e9 + 2), ("b", 5.0), ("c", None)], [("a", 1e9 + 7), ("a", None), ("c", None)]]
    frames = [spark.createDataFrame(h, "location string, total_cases double").select(
        "*", F.lit(None).cast("double").alias("total_deaths"),
        F.lit(1.0).alias("total_deaths_per_million")) for h in halves]
    joined = incremental.add_sums(*[incremental.location_sums(f) for f in frames])
    whole = incremental.location_sums(frames[0].union(frames[1]))
    assert_same_rows(rows_of(joined.select(*whole.columns)), rows_of(whole))


def test_files_merged_one_by_one_survive_a_stop(spark, data_root, tmp_path, monkeypatch):
    cases = tables.read_case_reports(spark, f"{data_root}/sf0.001")
    ids = [r[0] for r in cases.select("fetch_id").distinct().orderBy(F.desc("fetch_id")).limit(6).collect()]
    root = str(tmp_path / "keyed")
    assert incremental.read_merged(spark, root).count() == 0
    monkeypatch.setattr(intake, "MANY_FOLDERS", 3)
    for k, fetch in enumerate(ids):
        own = cases.where(F.col("fetch_id") == fetch)
        if k == 3:
            before = sorted(rows_of(incremental.read_merged(spark, root)), key=repr)

            def stop(*_):
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(intake.live, "publish", stop)
                with pytest.raises(RuntimeError):
                    incremental.merge_new_files(own, root)
            assert sorted(rows_of(incremental.read_merged(spark, root)), key=repr) == before
        assert incremental.merge_new_files(own, root)
        assert not incremental.merge_new_files(own, root)
    assert incremental.merge_new_files(cases, root) and not incremental.merge_new_files(cases, root)
    expected = queries.latest_report_per_location(spark, f"{data_root}/sf0.001")
    assert_same_rows(rows_of(incremental.read_merged(spark, root)), rows_of(expected))
