"""Counting quotient filters: exact counters of number pairs, sorted and compact.

A pair of numbers of up to 32 or 64 bits is permuted by an invertible mix.  The
first half of the result is the quotient, the second the remainder; nothing is
cut off, so the pair can be restored and counts are exact.  Entries are sorted by
quotient and remainder.  Quotients are evenly spread, so they are stored as small
gaps, and their first bits deal the entries evenly to shards.  Filters of one
shard are merged like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

ROUND_KEYS = [np.uint64(k) for k in (0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89)]
FACTOR = np.uint64(0x9E3779B97F4A7C15)

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def _round(x: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    x = (x ^ key) * FACTOR
    return ((x ^ (x >> np.uint64(29))) * FACTOR) >> np.uint64(64 - bits)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of pairs of numbers below ``2 ** bits``."""
    for key in ROUND_KEYS:
        left, right = right, left ^ _round(right, key, bits)
    return left, right


def restore(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that :func:`permute` made the quotients and remainders of."""
    for key in reversed(ROUND_KEYS):
        quotient, remainder = remainder ^ _round(quotient, key, bits), quotient
    return quotient, remainder


def counted(quotient: np.ndarray, remainder: np.ndarray, times: np.ndarray) -> Entries:
    """Sorted distinct entries with the sums of their counts."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder = quotient[order], remainder[order]
    first = np.flatnonzero(np.r_[True, (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])][:len(order)])
    return quotient[first], remainder[first], np.add.reduceat(times[order], first) if len(first) else times


def _packed(values: np.ndarray) -> bytes:
    """The numbers in as many bytes each as the largest needs; the first byte tells how many."""
    width = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(-1, width)
    return out.view("<u8").ravel()


def shards_of(entries: Entries, bits: int, shard_bits: int) -> Iterable[tuple[int, bytes, bytes, bytes]]:
    """``(shard, gaps, remainders, counts)`` of sorted entries, for every shard that has any."""
    quotient, remainder, times = entries
    shard = quotient >> np.uint64(bits - shard_bits)
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(shard)])
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(shard)]):
        part = quotient[a:b]
        base = shard[a] << np.uint64(bits - shard_bits)
        yield int(shard[a]), _packed(np.diff(part, prepend=base)), _packed(remainder[a:b]), _packed(times[a:b])


def merged(shard: int, filters: Iterable[tuple[bytes, bytes, bytes]], bits: int, shard_bits: int) -> Entries:
    """The entries of several filters of one shard with their summed counts."""
    base = np.uint64(shard) << np.uint64(bits - shard_bits)
    parts = [(np.cumsum(_unpacked(gaps), dtype=np.uint64) + base, _unpacked(rest), _unpacked(times)) for gaps, rest, times in filters]
    return counted(*(np.concatenate(column) for column in zip(*parts)))
