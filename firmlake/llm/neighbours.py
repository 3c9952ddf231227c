"""Nearest neighbours by inner product: inverted lists scanned with early abandonment.

Vectors are dealt to lists by k-means centres fitted on a bounded sample, and a
query looks into as many lists as the sample needed for the wanted recall.  In a
list, all vectors are rotated at random, so that the first columns of two
vectors tell about their whole distance.  The columns are read in blocks; after
each block a test drops the candidates whose distance is already too large to
reach the query's best ones.  What is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import checkpoint_dir

SAMPLE_ROWS = 10_000
LISTS = 64
LIST_ROWS = 50_000  # larger tables get more lists, so that a list keeps about this many rows
SAMPLE_RECALL = 0.97
BLOCK_COLUMNS = 16
# Error rate of the test: a candidate goes if its partial distance is this many deviations too large.
CERTAINTY = 2.1
POOL = 8  # times as many rows as wanted give the first limit
# Share of candidates left from which on they are looked at one by one.
FEW_LEFT = 0.2
GROUP_ROWS = 4096
GROUP_QUERIES = 1024


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, v)``, ``v`` as bytes of doubles, without NULL, zero, empty or non-finite vectors and NULL ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if i is not None and v and None not in v:
                    x = np.array(v, dtype=np.float64)
                    if np.isfinite(x).all() and x.any():
                        rows.append((i, x.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())],
                                             names=["vec_id", "v"])

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(pack, "vec_id long, v binary")


def _matrix(packed, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(-1, width)


def _order_of_lists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Lists from the most to the least promising for every row."""
    return np.argsort(-(x @ centres.T), axis=1, kind="stable")


def _nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(x @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def fit_lists(sample: np.ndarray, lists: int, k: int) -> tuple[np.ndarray, int]:
    """K-means centres, and how many lists a query must probe for ``SAMPLE_RECALL`` on the sample itself."""
    centres = sample[np.linspace(0, len(sample) - 1, min(lists, len(sample))).astype(int)]
    for _ in range(10):
        near = _nearest_centre(sample, centres)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        count = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(count > 0, total / np.maximum(count, 1), centres)
    queries = sample[:500]
    best = np.argsort(-(queries @ sample.T), axis=1)[:, :k]
    place = np.argsort(_order_of_lists(queries, centres), axis=1)
    needed = np.sort(np.take_along_axis(place, _nearest_centre(sample, centres)[best], axis=1).ravel())
    return centres, int(needed[min(len(needed) - 1, int(SAMPLE_RECALL * len(needed)))]) + 1


def largest_part(columns: int, width: int) -> float:
    """How much of a squared distance its first ``columns`` can hold after a random rotation, but for rare cases.

    That share follows a beta distribution, whose mean and deviation are used here.
    """
    share = columns / width
    return share + CERTAINTY * np.sqrt(2 * share * (1 - share) / (width + 2))


def scan(queries: np.ndarray, rows: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """``(query, row)`` pairs that may be among a query's ``k`` best, and how many column values that took."""
    width = rows.shape[1]
    q, x = queries @ rotation, rows @ rotation
    q2, x2 = (q ** 2).sum(axis=1), (x ** 2).sum(axis=1)
    if len(rows) <= k:
        return *np.nonzero(np.ones((len(q), len(x)), dtype=bool)), 0
    part, limit, reached, read = np.zeros((len(q), len(x))), None, -np.inf, 0
    for cut in range(0, width, BLOCK_COLUMNS):
        end = min(cut + BLOCK_COLUMNS, width)
        a, b = q[:, cut:end], x[:, cut:end]
        read += part.size * (end - cut)
        if part.ndim == 2:
            part += (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
            # The k-th best score among the closest by the columns so far is what the others have to reach.
            pool = min(POOL * k, len(x))
            first = np.argpartition(part - x2, pool - 1, axis=1)[:, :pool]
            score = np.concatenate([np.einsum("qd,qkd->qk", q[s:s + 128], x[first[s:s + 128]]) for s in range(0, len(q), 128)])
            reached = np.maximum(reached, np.partition(score, pool - k, axis=1)[:, pool - k, None])
            limit = np.maximum(q2[:, None] + x2 - 2 * reached, 0)
        else:
            part = part + ((a[i] - b[j]) ** 2).sum(axis=1)
        stay = part <= limit * (largest_part(end, width) + 1e-9) + 1e-12
        if part.ndim == 1:
            i, j, part, limit = i[stay], j[stay], part[stay], limit[stay]
        elif end == width or stay.mean() < FEW_LEFT:  # until then whole blocks of columns are the faster way
            i, j = np.nonzero(stay)
            part, limit = part[i, j], limit[i, j]
    return i, j, read


def nearest(vectors: DataFrame, k: int = 20, every: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for every row whose id is divisible by ``every``.

    ``score`` is the inner product in double precision; ties go to the smaller
    id; a query is no neighbour of its own.  Vectors that are NULL, empty, zero
    or hold NULL or non-finite values take no part; all others must be of one
    length.  Of equal vectors, only the ``k + 1`` with the smallest ids can be
    among anyone's nearest, so no more of them are scanned.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    packed = usable_vectors(vectors, id_col, vector_col).checkpoint()
    sample = packed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = len(sample.v[0]) // 8
    lists = min(SAMPLE_ROWS // 10, max(LISTS, packed.count() // LIST_ROWS))
    centres, probes = fit_lists(_matrix(sample.v, width), lists, k)
    rotation = np.linalg.qr(np.random.default_rng(42).standard_normal((width, width)))[0]

    def assign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            near = _nearest_centre(_matrix(part.column(1).to_pylist(), width), centres) if part.num_rows else []
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(near, pa.int32())], names=["vec_id", "v", "list"])

    same = Window.partitionBy("v").orderBy("vec_id")
    rows = packed.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).select("vec_id", "v") \
        .mapInArrow(assign, "vec_id long, v binary, list int").checkpoint()
    parts = {r.list: -(-r["count"] // GROUP_ROWS) for r in rows.groupBy("list").count().collect()}  # at most LISTS rows
    queries = packed.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // GROUP_QUERIES)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                order = _order_of_lists(_matrix(part.column(1).to_pylist(), width), centres)[:, :probes]
                at, found = np.repeat(np.arange(part.num_rows), order.shape[1]), order.ravel()
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), part.column(1).take(pa.array(at)),
                                                  pa.array(found, pa.int32())], names=["vec_id", "v", "list"])

    count = F.element_at(F.create_map(*[F.lit(x) for kv in parts.items() for x in kv]), F.col("list"))
    asked = queries.mapInArrow(probe, "vec_id long, v binary, list int").where(count.isNotNull()) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), (count - 1).cast("int")))) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    held = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), count).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))))

    def search(some: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if some.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        q, x = _matrix(some.v, width), _matrix(data.v, width)
        i, j, _ = scan(q, x, rotation, k + 1)
        ids = data.vec_id.to_numpy()
        score = np.concatenate([(q[i[s:s + 65536]] * x[j[s:s + 65536]]).sum(axis=1) for s in range(0, len(i), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place <= k
        return pd.DataFrame({"query_id": some.vec_id.to_numpy()[i[best]], "vec_id": ids[j[best]], "score": score[best]})

    keys = ["list", "part", "block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.where("query_id <> vec_id").withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
