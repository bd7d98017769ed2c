"""Forecasts of each location's cumulative cases, with the error found on held-out days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days held out to measure the error.
TEST_DAYS = 14
#: Stretches of as many days before them that choose the trend together.
TRIALS = 6
#: A trend counts only if its error in the trials is at most this share of that of no trend.
CLEARLY_BETTER = 0.7
#: Trends to choose from: days that it is taken from, and the share of it that goes on.
TRENDS = [(days, share) for days in (7, 14, 28, 91) for share in (0.5, 0.75, 1.0)]


def _usual(back: int | Column) -> Column:
    """The median count of the week that ends so many days before the last; NULL before the start."""
    first = F.size("counts") - back - 6
    return F.when(first > 0, F.array_sort(F.slice("counts", F.greatest(first, F.lit(1)), 7))[3])


def _trend_forecast(ahead: Column, origin: int, trend: Column) -> Column:
    """Cases so many days after ``origin`` (counted back from the last day), by one trend.

    Trends lie between the medians of two weeks, so one mistaken count doesn't bend them.
    """
    slope = (_usual(F.lit(origin)) - _usual(trend["days"] + origin)) / trend["days"] * trend["share"]
    return F.try_element_at("counts", F.lit(-origin - 1)) + F.when(
        trend["share"] > 0, slope).otherwise(0.0) * ahead


def _mean_error(origin: int, days: int, trend: Column) -> Column:
    """Mean absolute error over the ``days`` after ``origin``; NULL where the series is too short."""
    errors = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda h: F.abs(
        F.try_element_at("counts", h - origin - 1) - _trend_forecast(h, origin, trend)))
    return F.aggregate(errors, F.lit(0.0), lambda total, e: total + e) / days


def forecast_cases(series: DataFrame, weeks: int = 4, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast rows per location of a gap-free daily ``series`` (``location, day, total_cases``).

    The newest count grows on by a recent trend, of which some share lasts.  The trend that did
    best in several trials before the held-out days is taken, or none if repeating the last
    count did about as well or the series is too short to tell.  ``mean_error`` is what that choice misses on the held-out days, and
    ``repeat_error`` what repeating the last count does; both are NULL for shorter series.

    A location's counts make one array, no longer than its days; everything else works on it.
    """
    trend = lambda days, share: F.struct(F.lit(days).alias("days"), F.lit(float(share)).alias("share"))
    none = trend(1, 0)
    own = series.groupBy("location").agg(
        F.max("day").alias("last_day"),
        F.transform(F.array_sort(F.collect_list(F.struct("day", "total_cases"))),
                    lambda x: x["total_cases"]).alias("counts"))
    tried = F.array(*[F.struct(
        (sum(_mean_error((k + 2) * test_days, test_days, t) for k in range(TRIALS))
         * (CLEARLY_BETTER if t is none else 1.0)).alias("error"), t.alias("trend"))
        for t in (none, *(trend(*x) for x in TRENDS))])
    known = F.array_min(F.filter(tried, lambda x: x["error"].isNotNull()))
    chosen = own.withColumn("trend", F.coalesce(known["trend"], none))
    measured = chosen.select(
        "*", _mean_error(test_days, test_days, F.col("trend")).alias("mean_error"),
        _mean_error(test_days, test_days, none).alias("repeat_error"),
        F.explode(F.sequence(F.lit(7), F.lit(7 * weeks), F.lit(7))).alias("days_ahead"))
    return measured.select(
        "location", "last_day", F.element_at("counts", -1).alias("last_cases"), "days_ahead",
        F.date_add("last_day", F.col("days_ahead")).alias("day"),
        F.greatest(F.coalesce(_trend_forecast(F.col("days_ahead"), 0, F.col("trend")),
                              F.element_at("counts", -1)), F.lit(0.0)).alias("total_cases"),
        F.when(F.col("trend.share") > 0, F.col("trend.days")).alias("trend_days"),
        F.col("trend.share").alias("trend_share"), "mean_error", "repeat_error")
