"""Case forecasts on made-up series and on the test tables."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

import pytest

from epizone.operators.forecast import forecast_cases
from epizone.plans import queries


def test_forecasts_follow_what_a_series_did(spark):
    start = date(2024, 1, 1)
    made = {"steady": [10.0 * k for k in range(200)], "still": [5.0] * 200, "short": [1.0, 4.0],
            "slowing": [100.0 * (1 - 0.98 ** k) for k in range(200)]}
    rows = [(name, start + timedelta(days=k), v) for name, own in made.items() for k, v in enumerate(own)]
    found = forecast_cases(spark.createDataFrame(rows, "location string, day date, total_cases double"))
    own = {(r.location, r.days_ahead): r for r in found.collect()}
    assert len(own) == 16
    assert own["steady", 28].total_cases == pytest.approx(1990 + 280) and own["steady", 7].mean_error < 1e-9
    assert own["steady", 7].repeat_error == pytest.approx(75)
    assert own["steady", 7].day == start + timedelta(days=206)
    assert own["still", 28].total_cases == 5 and own["still", 28].trend_days is None
    assert own["short", 14].total_cases == 4 and own["short", 14].mean_error is None
    assert own["slowing", 7].mean_error < own["slowing", 7].repeat_error


def test_trends_beat_repeating_the_last_count(spark, data_root):
    # Where reports are frequent.  Summed errors would only tell of a few mistaken counts.
    rows = queries.case_forecast(spark, f"{data_root}/sf0.1").where(
        "days_ahead = 7 and mean_error is not null and trend_share > 0").collect()
    assert len(rows) > 100 and sum(r.mean_error < r.repeat_error for r in rows) > 0.8 * len(rows)
    assert median(r.mean_error / r.last_cases for r in rows) < 0.5 * median(
        r.repeat_error / r.last_cases for r in rows)
