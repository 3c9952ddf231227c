"""Exact running totals inside large groups, without gathering a group in one task.

A window over a whole group sorts that group in a single task.  Here each group
is cut into buckets: every bucket gets the sum of the buckets before it (one row
per group and bucket, aggregated map-side), and only the rows of one bucket are
sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def shuffled(key: str | Column, buckets: int = BUCKETS) -> tuple[Column, list[Column]]:
    """Bucket and order for rows in a repeatable random order, fixed by ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key), F.lit(buckets)), [F.xxhash64(key), key]


def running_total(df: DataFrame, group: str, value: Column, out: str, bucket: Column,
                  order: list[Column]) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows before this one in its group.

    Rows stand in the order of ``bucket`` (an integer), then of ``order``.  With
    ``value=lit(1)`` the result is a gapless row number from 0.  Rows whose group
    is NULL form a group.  Rows that tie in everything may take each other's place.
    """
    keys = ["_name", "_none", "_bucket"]
    rows = df.select("*", value.cast("long").alias("_value"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("_name"),
                     F.col(group).isNull().alias("_none"), bucket.cast("long").alias("_bucket"))
    before = Window.partitionBy("_name", "_none").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum")) \
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out, F.coalesce(F.sum("_value").over(inside), F.lit(0))) \
        .join(starts, keys).withColumn(out, F.col(out) + F.col("_start")).drop("_value", "_start", *keys)
