"""The highest inner products of integer vectors, exactly, by histograms of scores.

Every query is scored against every row.  No list of all scores is kept: tasks
count the scores in about a thousand intervals, the sums tell in which interval a
query's k-th highest score lies, and that interval is divided further until it
is a single value.  A last pass then keeps the scores above that value, and of those
equal to it the smallest ids.

Queries are taken in blocks of bounded size.  A block travels to all tasks while the
rows stay where they are, so nothing is shuffled but histograms and results.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import checkpoint_dir

SCALE = 256
BINS = 1024
BLOCK_QUERIES = 4096
BLOCK_NUMBERS = 1 << 21  # vector components of the queries in one block
TILE_SCORES = 1 << 21  # scores that a task holds at a time
EXACT = 1 << 53  # whole numbers below this are exact as doubles
LARGEST = float(1 << 62)


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(vec_id, v, size, peak)``: ``floor(256 * x)`` of the usable vectors as packed 64-bit integers."""
    for batch in batches:
        rows = []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values
            if values is not None and not values.null_count:
                x = np.floor(SCALE * values.to_numpy(zero_copy_only=False))
                if (np.abs(x) < LARGEST).all():  # false for NaN and infinity
                    rows.append((i, x.astype(np.int64).tobytes(), len(x), int(np.abs(x).max(initial=0))))
        ids, packed, size, peak = zip(*rows) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary()), pa.array(size, pa.int32()), pa.array(peak, pa.int64())],
                                         names=["vec_id", "v", "size", "peak"])


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows of ``width`` numbers; missing ones are zero."""
    if any(len(v) != 8 * width for v in packed):
        packed = [v[:8 * width].ljust(8 * width, b"\0") for v in packed]
    return np.frombuffer(b"".join(packed), dtype=np.int64).reshape(len(packed), width)


def _scored(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some rows and the exact inner products of all queries with them."""
    floats, reach = queries.astype(np.float64), float(np.abs(queries.astype(np.float64)).sum(axis=1).max())
    rows = max(1, TILE_SCORES // len(queries))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            x = _matrix(part.column(1).to_pylist(), queries.shape[1])
            small = reach * float(np.abs(x).max(initial=0)) < EXACT
            yield part.column(0).to_numpy(), (floats @ x.T.astype(np.float64)).astype(np.int64) if small else queries @ x.T


def _histograms(ids: np.ndarray, queries: np.ndarray, low: np.ndarray, step: int, k: int):
    """Counts ``(query, bin, times)`` of the scores in ``BINS`` intervals of width ``step`` from ``low`` on.

    Scores above the last interval count there.  What lies below a task's own k-th
    highest score can't hold the k-th of all, and is left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ids), BINS), dtype=np.int64)
        first = np.arange(len(ids))[:, None] * BINS
        for other, score in _scored(batches, queries):
            use = (score >= low[:, None]) & (ids[:, None] != other)
            place = np.minimum((score - low[:, None]) // step, BINS - 1) + first
            total += np.bincount(place[use], minlength=total.size).reshape(total.shape)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(total[query, place])], names=["query", "bin", "times"])

    return work


def _best(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
    """``(query_id, vec_id, score)`` of scores of at least ``least``, at most ``k`` per query and task."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, dtype=np.int64)] * 3
        for other, score in _scored(batches, queries):
            query, row = np.nonzero((score >= least[:, None]) & (ids[:, None] != other))
            found = [np.r_[old, new] for old, new in zip(found, (query, other[row], score[query, row]))]
            order = np.lexsort((found[1], -found[2], found[0]))
            found = [column[order] for column in found]
            rank = np.arange(len(order)) - np.searchsorted(found[0], found[0])
            found = [column[rank < k] for column in found]
        yield pa.RecordBatch.from_arrays([pa.array(ids[found[0]]), pa.array(found[1]), pa.array(found[2])], names=["query_id", "vec_id", "score"])

    return work


def _limits(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, bound: int, k: int) -> np.ndarray:
    """Every query's k-th highest score, or the lowest possible one if there are fewer rows."""
    low, step = np.full(len(ids), -bound, dtype=np.int64), -(-(2 * bound + 1) // BINS)
    best = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        counts = rows.mapInArrow(_histograms(ids, queries, low, step, k), "query long, bin long, times long") \
            .groupBy("query", "bin").agg(F.sum("times").alias("times"))
        # One row per query at most: the highest interval that has k scores in it and above.
        reached = counts.withColumn("seen", F.sum("times").over(best)).where(F.col("seen") >= k) \
            .groupBy("query").agg(F.max("bin").alias("bin")).toPandas()
        low[reached["query"].to_numpy(dtype=np.int64)] += reached["bin"].to_numpy(dtype=np.int64) * step
        if step == 1 or not len(reached):
            return low
        step = -(-step // BINS)


def top_scores(vectors: DataFrame, k: int = 5, every: int = 50, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of every row whose id is divisible by ``every``.

    Components x count as ``floor(256 * x)``; the score is their inner product,
    which must stay within 62 bits.  Ties go to the smaller id.  A query does not find
    its own id; with fewer than ``k`` other rows it finds all of them.  Vectors that are NULL
    or hold NULL or non-finite values take no part, nor do rows without an id.
    Where lengths differ, missing components count as zero.  A repeated row is
    found as often as it comes, and asks once.
    """
    spark = vectors.sparkSession
    out = f"{checkpoint_dir(spark)}/top-scores-{uuid.uuid4().hex}"
    schema = "query_id long, rank long, vec_id long, score long"
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")) \
        .mapInArrow(whole_vectors, "vec_id long, v binary, size int, peak long").checkpoint()
    asked = rows.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("v").alias("v"))
    width, peak = rows.agg(F.max("size"), F.max("peak")).first()
    number = asked.count()
    if not number:
        return spark.createDataFrame([], schema)
    width = max(width, 1)
    blocks = -(-number // max(1, min(BLOCK_QUERIES, BLOCK_NUMBERS // width)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).checkpoint()
    rows = rows.select("vec_id", "v")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        some = asked.where(F.col("block") == block).toArrow()
        if some.num_rows:
            ids, queries = some["vec_id"].to_numpy(), _matrix(some["v"].to_pylist(), width)
            bound = min(int(np.abs(queries).sum(axis=1).max()) * peak, 1 << 61)
            least = _limits(rows, ids, queries, bound, k)
            rows.mapInArrow(_best(ids, queries, least, k), "query_id long, vec_id long, score long") \
                .withColumn("rank", F.row_number().over(ranking).cast("long")).where(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
