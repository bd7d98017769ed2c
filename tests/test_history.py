"""Bucketed ordered checks agree with a whole-location brute force on small timelines."""

from __future__ import annotations

import datetime as dt
import random

from epizone import config
from epizone.operators import history


def _timeline(spark):
    # A made-up feed: random fetch times, dates that are sometimes weeks old or malformed,
    # falling counts, repeated files, and a location holding most lines.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    fetch = 0
    for loc in ["Hot", "Cold", "Mid"]:
        for i in range(120 if loc == "Hot" else 25):
            fetch += 1
            at = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
            day = (at - dt.timedelta(days=rng.choice([0, 0, 0, 3, 20]))).date()
            date_text = rng.choice([f"{day.year}/{day.month:02d}/{day.day}", "n/a", None])
            cases = rng.choice([str(1000 + i * 10), str(900 + i * 10), "NaN", " 5 "])
            row = (fetch, 1, at, None, None, loc, date_text, cases, None, None, None, None,
                   None, None)
            rows.append(row)
            if rng.random() < 0.2:  # a file loaded twice
                rows.append(row)
    # Two lines sharing one fetch time (same file), and a tie on fetched_at across files.
    rows.append((fetch + 1, 1, base, None, None, "Mid", "2024/03/09", "5000", None, None, None,
                 None, None, None))
    rows.append((fetch + 1, 2, base, None, None, "Mid", "2024/03/01", "4000", None, None, None,
                 None, None, None))
    return spark.createDataFrame(rows, config.CASE_REPORTS_SCHEMA)


def _brute_late(rows):
    lines = {(r.fetch_id, r.row_no): r for r in rows}
    out = set()
    for key, r in lines.items():
        d = history_date(r.last_updated_date)
        if d is None:
            continue
        earlier = [history_date(o.last_updated_date) for o in lines.values()
                   if o.location == r.location and o.fetched_at < r.fetched_at]
        earlier = [e for e in earlier if e is not None]
        if earlier and max(earlier) > d:
            out.add((key[0], key[1], max(earlier)))
    return out


def history_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _count(text):
    import re

    m = re.fullmatch(r"\s*([0-9]+(\.[0-9]+)?)\s*", text or "")
    return float(m.group(1)) if m else None


def test_late_reports_match_brute_force(spark):
    cases = _timeline(spark)
    rows = cases.collect()
    for seconds in (3600, 600, 86400 * 30):
        got = {(r.fetch_id, r.row_no, r.newest_before)
               for r in history.late_reports(cases, bucket_seconds=seconds).collect()}
        assert got == _brute_late(rows), seconds


def test_cumulative_regressions_match_brute_force(spark):
    cases = _timeline(spark)
    lines = {(r.fetch_id, r.row_no): r for r in cases.collect()}
    expected = set()
    by_loc = {}
    for r in lines.values():
        if _count(r.total_cases) is not None:
            by_loc.setdefault(r.location, []).append(r)
    for items in by_loc.values():
        items.sort(key=lambda r: (r.fetched_at, r.fetch_id, r.row_no))
        for prev, cur in zip(items, items[1:]):
            if _count(cur.total_cases) < _count(prev.total_cases):
                expected.add((cur.fetch_id, cur.row_no, _count(prev.total_cases)))
    for seconds in (3600, 600, 86400 * 30):
        got = {(r.fetch_id, r.row_no, r.previous_cases)
               for r in history.cumulative_regressions(cases, bucket_seconds=seconds).collect()}
        assert got == expected, seconds
