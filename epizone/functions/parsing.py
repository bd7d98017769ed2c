"""Parsing of text figures and dates as they arrive in case files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fraction, surrounding white space allowed.
PLAIN_DECIMAL = r"^\s*([0-9]+(\.[0-9]+)?)\s*$"
# The report date pattern yyyy/MM/d: four-digit year, two-digit month, one- or two-digit day.
REPORT_DATE_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{1,2}$"
REPORT_DATE_FORMAT = "yyyy/MM/d"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Text count to double; anything but a plain decimal number (NaN, '', '1.234.567') is NULL."""
    text = _col(c)
    number = F.regexp_extract(text, PLAIN_DECIMAL, 1)
    return F.when(text.rlike(PLAIN_DECIMAL), number.try_cast("double"))


def parse_report_date(c: str | Column) -> Column:
    """``yyyy/MM/d`` text naming a real calendar day to a date, else NULL."""
    text = _col(c)
    return F.when(text.rlike(REPORT_DATE_TEXT), F.try_to_date(text, REPORT_DATE_FORMAT))


def coerce_numeric(c: str | Column) -> Column:
    """Any value to double, with malformed text and NaN as NULL."""
    value = _col(c).try_cast("double")
    return F.when(~F.isnan(value), value)


def per_capita_rate(numerator: str | Column, denominator: str | Column,
                    scale: float = 1000.0) -> Column:
    """numerator / denominator × scale; NULL for a NULL input or a zero denominator."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(scale)


def utc_hour(c: str | Column) -> Column:
    """Start of the UTC clock hour of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
