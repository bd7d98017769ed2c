"""Projections and row filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epizone import config
from epizone.functions.parsing import coerce_numeric, parse_report_date, per_capita_rate


def drop_if_present(df: DataFrame, cols=("continent", "iso_code")) -> DataFrame:
    """Drop the named columns where they exist."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_available(df: DataFrame, cols) -> DataFrame:
    """Project columns; an entry may be a tuple of alternatives, the first present wins."""
    chosen = []
    for entry in cols:
        options = (entry,) if isinstance(entry, str) else tuple(entry)
        present = [c for c in options if c in df.columns]
        if not present:
            raise KeyError(f"none of {options} is a column")
        chosen.append(present[0])
    return df.select(*chosen)


def filter_not_null(df: DataFrame, cols) -> DataFrame:
    """Keep rows where all the named columns are non-NULL."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def filter_valid_features(df: DataFrame, positive=config.CLUSTER_FEATURES,
                          required=(config.RATE_COLUMN,)) -> DataFrame:
    """Rows whose ``positive`` columns are all above 0 and whose ``required`` are non-NULL."""
    conds = [F.col(c) > 0 for c in positive] + [F.col(c).isNotNull() for c in required]
    return df.where(reduce(lambda a, b: a & b, conds))


def parse_date(df: DataFrame, col: str = "last_updated_date") -> DataFrame:
    """Replace a ``yyyy/MM/d`` text column with a date, if it exists (bad text gives NULL)."""
    if col not in df.columns:
        return df
    return df.withColumn(col, parse_report_date(col))


def coerce_numeric_columns(df: DataFrame, cols) -> DataFrame:
    """Treat text measures as numbers: malformed text and NaN become NULL."""
    out = df
    for c in cols:
        if c in df.columns:
            out = out.withColumn(c, coerce_numeric(c))
    return out


def add_per_capita_rate(df: DataFrame, num: str = "total_cases", den: str = "population",
                        scale: float = 1000.0, out: str = "cases_per_thousand") -> DataFrame:
    """Add ``num / den × scale``; NULL for a NULL input or a zero denominator."""
    return df.withColumn(out, per_capita_rate(num, den, scale))


def has_columns(df: DataFrame, cols) -> bool:
    """True when every named column is present."""
    return all(c in df.columns for c in cols)
