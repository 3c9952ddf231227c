"""Encoding documents with a SentencePiece vocabulary and decoding them again."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmlake.llm.pieces import encoder_for
from firmlake.llm.textbatch import map_texts


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)``: piece ids with an end id last, and the text they decode to.

    ``model`` is the content of a SentencePiece BPE model file.  A NULL text
    counts as empty and has the end id only.  Repeated rows give repeated
    results; other columns are ignored.
    """
    def work(batch: pa.RecordBatch) -> dict:
        encoder, ids, ends = _encoded(batch, model)
        rows = np.split(ids, ends[:-1])
        return {"doc_id": batch.column(0), "ids": rows, "decoded": _decoded(encoder, rows)}

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs.select(id_col, text_col), work, f"doc_id {kind}, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of :func:`encode_documents`.

    The digests are of the decimal ids joined by single spaces and of the
    decoded text in UTF-8.  They are taken where the ids are made, so the ids
    themselves are never moved.
    """
    def work(batch: pa.RecordBatch) -> dict:
        encoder, ids, ends = _encoded(batch, model)
        digits = np.array([b"%d " % i for i in range(encoder.size)]).view(np.uint8).reshape(encoder.size, -1)
        rows = np.split(ids, ends[:-1])
        shown = (digits[r].ravel() for r in rows)
        return {"doc_id": batch.column(0), "n_tokens": np.diff(ends, prepend=0),
                "ids_sha256": [_sha256(s[s != 0][:-1].tobytes()) for s in shown],
                "decoded_sha256": [_sha256(t.encode()) for t in _decoded(encoder, rows)]}

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs.select(id_col, text_col), work,
                     f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(batch: pa.RecordBatch, model: bytes):
    """The encoder, all ids with an end id after each text, and where each text's ids end."""
    encoder = encoder_for(model)
    ids, count = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
    return encoder, np.insert(ids, np.cumsum(count), encoder.end), np.cumsum(count + 1)


def _decoded(encoder, rows: list[np.ndarray]) -> list[str]:
    return [encoder.library.decode(r.tolist()) for r in rows]


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
