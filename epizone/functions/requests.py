"""Resolution of report requests: take the report name from the body or the event.

The body is parsed with Python's ``json`` module inside an Arrow-batched pandas UDF so
that duplicate keys (the last one wins), escapes, and what counts as an empty value
follow one definition; Spark's JSON readers reject or merge such bodies differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epizone import config

RESOLUTION = T.StructType([
    T.StructField("outcome", T.StringType()),   # ok, malformed or invalid_table
    T.StructField("name", T.StringType()),      # the resolved name when it is text
    T.StructField("name_is_text", T.BooleanType()),
])


def make_resolver(valid):
    """(body, event_table) -> (outcome, name, name_is_text) for one request."""
    valid = frozenset(valid)

    def resolve(body, event_table):
        import json

        def refuse(constant):
            raise ValueError(constant)

        text = body if isinstance(body, str) and body else "{}"
        try:
            payload = json.loads(text, parse_constant=refuse)
        except (ValueError, RecursionError):
            return ("malformed", None, False)
        if not isinstance(payload, dict):
            return ("malformed", None, False)
        name = payload.get("table")
        unset = name is None or name == "" or isinstance(name, (int, float)) and name == 0
        if unset and isinstance(event_table, str) and event_table:
            name = event_table
        is_text = isinstance(name, str)
        if is_text:
            # Half of a surrogate pair, which an escape can name, is no valid text.
            name = name.encode("utf-8", "replace").decode("utf-8")
        if is_text and name in valid:
            return ("ok", name, True)
        return ("invalid_table", name if is_text else None, is_text)

    return resolve


def _make_udf(valid):
    # Nested so that it is shipped to Python workers by value, needing only pandas.
    resolve = make_resolver(valid)

    def resolve_batch(body, event_table):
        import pandas as pd

        rows = [resolve(b, e) for b, e in zip(body, event_table)]
        return pd.DataFrame(rows, columns=["outcome", "name", "name_is_text"])

    return F.pandas_udf(resolve_batch, RESOLUTION)


_RESOLVE = _make_udf(config.REPORT_NAMES)


def resolve_request(body: str | Column, event_table: str | Column) -> Column:
    """Struct of (outcome, name, name_is_text) for each request, Arrow-batched."""
    return _RESOLVE(body, event_table)
