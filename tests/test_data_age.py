"""The age of the case data at each request, against a search through all files."""

from __future__ import annotations

from datetime import timedelta

import pytest

from epizone.plans import queries
from epizone.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_get_the_newest_file_fetched_by_then(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    files = {(r.fetched_at, r.fetch_id) for r in tables.read_case_reports(spark, where).select(
        "fetched_at", "fetch_id").distinct().collect()}
    received = {r.request_id: r.received_at
                for r in tables.read_report_requests(spark, where).collect()}
    expected = {}
    for answer in queries.serve_report_requests(spark, where).where("status = 200").collect():
        at = received[answer.request_id]
        found = max((f for f in files if f[0] <= at), default=None)
        expected[answer.request_id] = (answer.report, at, found and found[1],
                                       found and (at - found[0]) // timedelta(seconds=1))
    rows = queries.data_age_at_request(spark, where).collect()
    assert len(rows) == len(expected) > 0
    assert {r.request_id: tuple(r)[1:] for r in rows} == expected
