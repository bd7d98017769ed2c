"""Rendering rows as JSON records with every value as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_record(df: DataFrame) -> Column:
    """A JSON object keyed by column name; values as JSON strings, NULL as JSON null."""
    fields = [F.col(c).cast("string").alias(c) for c in df.columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def json_records(df: DataFrame, out: str = "record") -> DataFrame:
    """One JSON object per row."""
    return df.select(json_record(df).alias(out))
