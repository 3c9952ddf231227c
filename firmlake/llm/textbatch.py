"""Reading whole texts in Python workers in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str,
              names: list[str] | None = None) -> DataFrame:
    """Applies ``work`` to record batches holding a few megabytes of data each.

    ``work`` returns one list or array per column of ``schema``; ``names`` lists
    the columns where types with commas in them keep them from being read off.  A batch is
    only larger when a single row is.
    """
    names = names or [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch):
                out = work(part)
                yield pa.RecordBatch.from_pydict({n: out[n] for n in names})

    return df.mapInArrow(run, schema)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halves a batch until its parts are at most ``CHUNK_BYTES`` or one row."""
    if not batch.num_rows:
        return
    if batch.num_rows == 1 or batch.get_total_buffer_size() <= CHUNK_BYTES or batch.nbytes <= CHUNK_BYTES:
        yield batch
        return
    half = batch.num_rows // 2
    yield from split_batch(batch.slice(0, half))
    yield from split_batch(batch.slice(half))


def packed_rows(docs: DataFrame) -> DataFrame:
    """``(_id, _row)``: the ``doc_id`` and the whole row, so that no column clashes with those of a join."""
    return docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))


def unpacked(joined: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The packed rows' columns again, with a new ``text``."""
    return joined.select(*(text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in columns))
