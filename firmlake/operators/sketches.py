"""Estimated distinct counts that grow with new data: stored sketches are merged, old rows not read again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 14  # 2 ** 14 registers: a standard error below one percent


def distinct_sketches(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per value of ``by``, the number of rows and a HyperLogLog sketch of every column's non-NULL values."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *[F.hll_sketch_agg(c, PRECISION).alias(c) for c in columns])


def running_distinct(sketches: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """For every value of ``by`` in order, the rows and estimated distinct values up to there.

    ``sketches`` has one row per value of ``by``, such as a month or an edition, whatever the
    size of the data behind it.
    """
    so_far = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(by, F.sum("rows").over(so_far).alias("rows"),
                           *[F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(c) for c in columns])
