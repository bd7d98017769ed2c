"""A dimension is broadcast only within its limits of rows and bytes."""

from epizone.operators.joins import within_limits


def test_rows_and_bytes_are_both_limited(spark):
    dim = spark.createDataFrame([("a" * 1000, 1), (None, 2)], "location string, n int")
    assert within_limits(dim, 2, 1032)
    assert not within_limits(dim, 1, 1 << 20)
    assert not within_limits(dim, 2, 1031)
    assert within_limits(dim.where("n > 2"), 0, 0)
