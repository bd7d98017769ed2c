"""Parsers agree with a plain-Python statement of the rules on many random strings."""

from __future__ import annotations

import datetime as dt
import random
import re

from epizone.functions.parsing import parse_count, parse_report_date

ALPHABET = "0123456789/.- aN"


def _python_count(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([0-9]+(\.[0-9]+)?)\s*", text)
    return float(m.group(1)) if m else None


def _python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _samples(seed, n=3000):
    rng = random.Random(seed)
    out = [None]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            out.append(f"{rng.randint(1000, 2999)}/{rng.randint(0, 13):02d}/{rng.randint(0, 32)}")
        elif kind < 0.6:
            num = f"{rng.randint(0, 10**9)}" + (f".{rng.randint(0, 999)}" if rng.random() < 0.5 else "")
            out.append(" " * rng.randint(0, 2) + num + " " * rng.randint(0, 2))
        else:
            out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))))
    return out


def test_parsers_match_python_rules(spark):
    values = _samples(11)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", parse_count("t").alias("c"), parse_report_date("t").alias("d")).collect()
    for r in rows:
        assert r["c"] == _python_count(r["t"]), r["t"]
        assert r["d"] == _python_date(r["t"]), r["t"]
