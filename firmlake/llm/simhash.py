"""Near-duplicate documents by SimHash fingerprints, found through covering codes.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit on one of their halves.  The anchors of a half are the words of a code that
covers it: two Hamming codes of 15 bits and two free bits, so that every value
is at most one bit per block away from an anchor.  A fingerprint goes to every
anchor that the anchor nearest to a value one bit away could be (17 of 2^24 on
average).  Two halves with at most one different bit therefore meet at an
anchor, where all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.textbatch import map_texts
from firmlake.operators.graph import connected_components
from firmlake.session import checkpoint_dir

HASH_SEED = 42
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Fingerprints of one anchor up to this number are compared all with all at once.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of the text's word shingles, as a signed 64-bit number; 0 without words.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case; a bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    total, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype=np.uint64, count=n)
    for k in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > n).tobytes(), signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every document; other columns are ignored."""
    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "fp": [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]}

    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {dict(docs.dtypes)['doc_id']}, fp long")


@lru_cache(maxsize=1)
def nearest_codeword() -> np.ndarray:
    """For every 15-bit value the word of the Hamming code at most one bit away.

    The exclusive or of the positions (from 1) of the set bits is 0 for words of
    the code, else the position of the bit to turn.
    """
    value = np.arange(1 << 15)
    wrong = np.zeros(1 << 15, dtype=np.int64)
    for bit in range(15):
        wrong ^= np.where(value >> bit & 1, bit + 1, 0)
    return value ^ np.where(wrong > 0, 1 << np.maximum(wrong - 1, 0), 0)


def anchors(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, anchor)`` for every anchor that a fingerprint goes to, without repeats."""
    code = nearest_codeword()
    rows, found = [], []
    for half in (0, 1):
        value = fp.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        near = value.astype(np.int64)[:, None] ^ np.r_[0, 1 << np.arange(32)]
        anchor = code[near & 0x7FFF] | code[near >> 15 & 0x7FFF] << 15 | near >> 30 << 30
        anchor = np.sort(anchor, axis=1)
        new = np.ones(anchor.shape, dtype=bool)
        new[:, 1:] = anchor[:, 1:] != anchor[:, :-1]
        rows.append(np.nonzero(new)[0])
        found.append(anchor[new] | half << 32)
    return np.concatenate(rows), np.concatenate(found)


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b``: each node but the smallest of its group with that one."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (root[x], root[y], x, y):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _close_pairs(fp: np.ndarray, doc: np.ndarray, run: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of short runs (``run``: number of the anchor's run)."""
    a, b = [doc[:0]], [doc[:0]]
    left = np.arange(len(fp) - 1)
    step = 1
    while len(left := left[run[left] == run[np.minimum(left + step, len(fp) - 1)]]):
        left = left[left + step < len(fp)]
        near = left[np.bitwise_count(fp[left] ^ fp[left + step]) <= bits]
        a.append(doc[near])
        b.append(doc[near + step])
        step += 1
    return np.concatenate(a), np.concatenate(b)


def _hot_run(fp: np.ndarray, doc: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of one crowded anchor.

    Most of a crowd hangs together by single bits, which sorted look-ups find.
    Only fingerprints outside the largest such group are compared with all.
    """
    order = np.argsort(fp)
    fp, doc = fp[order], doc[order]
    a, b = [np.arange(len(fp))], [np.arange(len(fp))]
    for bit in range(64 if bits else 0):
        other = fp ^ np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(fp, other), len(fp) - 1)
        hit = np.flatnonzero(fp[at] == other)
        a.append(hit)
        b.append(at[hit])
    member, root = _roots(np.concatenate(a), np.concatenate(b))
    group = np.arange(len(fp))
    group[member] = root
    links = [(member, root)]
    outside = np.flatnonzero(group != np.bincount(group).argmax())
    for k in range(0, len(outside), 256):
        some = outside[k:k + 256]
        for j in range(0, len(fp), 1 << 15):
            x, y = np.nonzero(np.bitwise_count(fp[some, None] ^ fp[None, j:j + (1 << 15)]) <= bits)
            links.append(_roots(some[x], y + j))
    return doc[np.concatenate([x for x, _ in links])], doc[np.concatenate([y for _, y in links])]


def link_anchors(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """``(node, value)`` links from rows ``(anchor, fp, doc)`` sorted by anchor."""
    rest, links = None, []
    for batch in _with_end(batches):
        if batch is not None:
            new = np.array([c.to_numpy() for c in batch.columns])
            rest = new if rest is None else np.concatenate([rest, new], axis=1)
        if rest is None:
            break
        # The last anchor may go on in the next batch.
        cut = rest.shape[1] if batch is None else np.searchsorted(rest[0], rest[0, -1])
        anchor, fp, doc = rest[:, :cut]
        rest = rest[:, cut:]
        if not cut:
            continue
        fp = fp.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        length = np.diff(np.r_[starts, cut])
        for s, n in zip(starts[length > BLOCK], length[length > BLOCK]):
            links.append(_hot_run(fp[s:s + n], doc[s:s + n], bits))
        short = np.repeat((length > 1) & (length <= BLOCK), length)
        links.append(_roots(*_close_pairs(fp[short], doc[short], np.repeat(np.arange(len(starts)), length)[short], bits)))
        if len(links) > 64:
            links = [_roots(*map(np.concatenate, zip(*links)))]
    if links:
        node, root = _roots(*map(np.concatenate, zip(*links)))
        yield pa.RecordBatch.from_pydict({"node": np.r_[node, root], "value": np.r_[root, root]})


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)``: documents reachable from each other by fingerprints at most ``bits`` apart.

    ``component_id`` is the smallest ``doc_id`` of the group.  ``docs`` has
    ``doc_id`` (a whole number) and ``text``; other columns are ignored.  NULL,
    empty and blank texts have fingerprint 0.  Equal fingerprints are joined
    first, so many copies of a text weigh as one.  Rows without an id keep a
    fingerprint and the component of its other documents, or none.  ``bits`` may
    be 0 to 3, which the anchors are made for.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be between 0 and 3")
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").cast("long").alias("first")).checkpoint()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, first = (c.to_numpy() for c in batch.columns)
            row, anchor = anchors(fp)
            yield pa.RecordBatch.from_pydict({"anchor": anchor, "fp": fp[row], "first": first[row]})

    links = distinct.where("first is not null").mapInArrow(spread, "anchor long, fp long, first long") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(lambda rows: link_anchors(rows, bits), "node long, value long").distinct().checkpoint()
    groups = connected_components(links.select("node"), links)
    # Round-robin rows from a checkpoint let Spark split the join for a fingerprint with very many documents.
    known = distinct.join(groups, F.col("first") == F.col("node"), "left") \
        .select("fp", F.coalesce("component", "first").alias("component_id")).checkpoint()
    return prints.join(known, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, all columns kept."""
    found = near_duplicates(docs, shingle, bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
