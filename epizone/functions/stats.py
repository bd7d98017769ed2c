"""Aggregate expressions that stay defined where the plain ones would fail under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation of rows without NULLs; NULL for one row or a constant column.

    A constant column is told by its extremes: merging partial variances may round its
    deviation to a tiny number other than 0.
    """
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    return F.when(~constant, F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
