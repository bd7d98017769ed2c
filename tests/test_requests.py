"""Report requests: name resolution rules on made-up bodies, and the summaries."""

from __future__ import annotations

import datetime as dt

from epizone.operators import requests

T0 = dt.datetime(2024, 1, 1)

# Made-up request deliveries: (request_id, body, event_table, expected report/status/error).
CASES = [
    (1, '{"table": "clusters"}', None, ("clusters", 200, None)),
    (2, "", "hdi_analysis", ("hdi_analysis", 200, None)),
    (3, None, None, (None, 400, "invalid_table")),
    (4, '{"table": null}', "top_countries", ("top_countries", 200, None)),
    (5, '{"table": "top_countries"', "clusters", (None, 400, "malformed")),
    (6, "table=continent_stats", None, (None, 400, "malformed")),
    (7, '{"table": "hdi_analysis", "table": "numeric_summary"}', None,
     ("numeric_summary", 200, None)),
    (8, '{"table": "\\u0063lusters"}', None, ("clusters", 200, None)),
    (9, '{"table": 5}', "clusters", (None, 400, "invalid_table")),
    (10, '{"table": 0}', "clusters", ("clusters", 200, None)),
    (11, '{"table": false}', "", (None, 400, "invalid_table")),
    (12, '{"table": "Clusters"}', None, (None, 400, "invalid_table")),
    (13, '{"table": " clusters "}', None, (None, 400, "invalid_table")),
    (14, '["clusters"]', "clusters", (None, 400, "malformed")),
    (15, '{"table": ""}', None, (None, 400, "invalid_table")),
    (16, '{"table": "cluster_summary", "pad": "' + "x" * 5000 + '"}', None,
     ("cluster_summary", 200, None)),
    (17, '{}', None, (None, 400, "invalid_table")),
    (18, '{"table": true}', "clusters", (None, 400, "invalid_table")),
    (19, '{"table": []}', "clusters", (None, 400, "invalid_table")),
    (20, '{"table": {}}', "clusters", (None, 400, "invalid_table")),
    (21, '{"table": "clusters", "n": NaN}', None, (None, 400, "malformed")),
    (22, '{"table": "\\ud800"}', None, (None, 400, "invalid_table")),
]


def _requests(spark, extra=()):
    rows = [(rid, T0, body, event) for rid, body, event, _ in CASES] + list(extra)
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, body string, "
                                       "event_table string")


def test_each_rule(spark):
    got = {r["request_id"]: (r["report"], r["status"], r["error"])
           for r in requests.serve_requests(_requests(spark)).collect()}
    assert got == {rid: expected for rid, _, _, expected in CASES}


def test_summaries_count_distinct_requests(spark):
    df = _requests(spark, extra=[(1, T0, '{"table": "clusters"}', None)])
    summary = {(r["report"], r["error"]): r["requests"]
               for r in requests.outcome_summary(df).collect()}
    assert summary[("clusters", None)] == 3
    assert sum(summary.values()) == len(CASES)
    names = {r["name"]: r["requests"] for r in requests.rejected_names(df).collect()}
    assert names == {None: 7, "Clusters": 1, " clusters ": 1, "": 1, "?": 1}
