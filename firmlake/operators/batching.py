"""Exact ranks and numbered batches over sorted keys, without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every key into
one task.  Instead the keys are range-partitioned (balanced by sampling, so a
crowded key prefix does not make one partition huge), sorted inside each
partition, and numbered locally; the small table of per-partition counts then
gives each partition its offset.  The numbered keys are checkpointed so that
partition contents, and hence ranks, are fixed before the offsets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import checkpoint_dir


def rank_sorted_keys(keys: DataFrame, key: str, num_partitions: int | None = None) -> DataFrame:
    """Distinct values of ``key`` with ``rank`` 1..n in ascending order (NULLs dropped)."""
    spark = keys.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Repeats go first, with map-side aggregation, so that a much repeated key is one row of its range.
    ranged = (keys.select(key).where(F.col(key).isNotNull()).distinct()
              .repartitionByRange(n, F.col(key)).sortWithinPartitions(key))
    part = F.spark_partition_id()
    numbered = ranged.select(
        key, part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)).alias("_local"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # offsets has one row per partition: a bounded broadcast.
    return numbered.join(F.broadcast(offsets), "_part") \
        .select(key, (F.col("_offset") + F.col("_local") + 1).alias("rank"))


def assign_batches(keys: DataFrame, key: str, size: int, num_partitions: int | None = None) -> DataFrame:
    """Distinct sorted keys numbered into batches: ``batch_id = (rank - 1) div size + 1``."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    ranked = rank_sorted_keys(keys, key, num_partitions)
    batch = (F.floor((F.col("rank") - 1) / F.lit(size)) + 1).cast("int")
    return ranked.select(key, batch.alias("batch_id"))


def smallest_keys(keys: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` smallest distinct keys (a top-k; each task keeps at most ``n`` rows)."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
