"""SentencePiece BPE encoding by vectorised merge rounds.

The library merges one pair at a time from a priority queue.  Here the symbols
of many words lie in one flat numpy array.  In each round every word merges its
best pair (smallest rank, leftmost on ties) at the same time as all other
words; the array is compacted and words without a pair left drop out.  Words
are independent because no piece of the vocabulary crosses from a non-space
character to a following space, so each word's merges happen in the library's
order and the ids are equal to the library's.

The encoder keeps the ids of words it has met, up to a bound, so frequent words
are merged once per Python worker.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import sentencepiece

SPACE = "▁"
NO_RANK = np.int64(1) << 31
MAX_CACHED_WORDS = 500_000
# A round merges one pair of each word, so a word of very many characters would
# need as many rounds over its whole length; such words use a queue of pairs.
LONG_WORD = 1000


@lru_cache(maxsize=2)
def encoder_for(model: bytes) -> "PieceEncoder":
    """One encoder per Python worker and model file content."""
    return PieceEncoder(model)


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model that has byte fallback and identity normalisation."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.library
        size = sp.get_piece_size()
        if sp.normalize("a  Å ") != f"{SPACE}a{SPACE * 2}Å{SPACE}":
            raise ValueError("the model must keep texts as they are and add one leading space")
        special = {i for i in range(size) if sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        ids = {sp.id_to_piece(i): i for i in range(size) if i not in special}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("a piece of the model goes on after a space inside it")
        self.end = sp.eos_id()
        self.size = size
        # Symbols: a piece's id, or size + k for single characters that are no piece themselves.
        chars = sorted({c for p in ids for c in p if c not in ids})
        symbol = ids | {c: size + k for k, c in enumerate(chars)}
        self.char_symbol = np.full(0x110000, -1, dtype=np.int64)
        for c, s in symbol.items():
            if len(c) == 1:
                self.char_symbol[ord(c)] = s
        scores = {i: -sp.get_score(i) for i in ids.values()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values())))}
        self.base = np.int64(size + len(chars) + 1)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol.get(piece[:cut]), symbol.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * int(self.base) + right] = (order[scores[i]], i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in sorted(pairs)] + [NO_RANK], dtype=np.int64)
        self.pair_ids = np.array([pairs[k][1] for k in sorted(pairs)] + [-1], dtype=np.int64)
        self.units = re.compile(" +[^ ]*")
        self.space_ids = {p: i for p, i in ids.items() if not p.strip(SPACE)}
        self.forget()

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index into the pair table; the last entry stands for no such pair."""
        key = np.where((left < 0) | (right < 0), -1, left * self.base + right)
        at = np.searchsorted(self.pair_keys, key)
        found = self.pair_keys[np.minimum(at, len(self.pair_keys) - 1)] == key
        return np.where(found, at, len(self.pair_keys))

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words in one array, and the number of ids of each."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word = np.repeat(np.arange(len(words)), length)
        symbol = self.char_symbol[code]
        none = len(self.pair_keys)
        pair = np.full(len(symbol), none)
        changed = np.ones(len(symbol), dtype=bool)
        done_word, done_symbol, done_code = [], [], []
        while len(symbol):
            # Only pairs next to the last round's merges need a new look-up.
            changed[:-1] |= changed[1:]
            look = np.flatnonzero(changed[:-1])
            same = word[look] == word[look + 1]
            pair[look] = none
            pair[look[same]] = self._pair(symbol[look[same]], symbol[look[same] + 1])
            pair[-1] = none
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            # The smallest (rank, position) of each word: the best pair, leftmost on ties.
            best = np.minimum.reduceat((self.pair_ranks[pair] << 31) | np.arange(len(symbol)), starts)
            merges = (best >> 31) < NO_RANK
            at = (best & (NO_RANK - 1))[merges]
            symbol[at] = self.pair_ids[pair[at]]
            stay = np.ones(len(symbol), dtype=bool)
            stay[at + 1] = False
            active = np.repeat(merges, np.diff(np.r_[starts, len(symbol)]))
            for kept, values in ((done_word, word), (done_symbol, symbol), (done_code, code)):
                kept.append(values[~active])
            stay &= active
            changed[:] = False
            changed[at] = True
            word, symbol, code, pair, changed = (x[stay] for x in (word, symbol, code, pair, changed))
        word, symbol, code = map(np.concatenate, (done_word, done_symbol, done_code))
        order = np.argsort(word, kind="stable")
        word, symbol, code = word[order], symbol[order], code[order]
        symbol, word = self._with_bytes(symbol, code, word)
        return symbol, np.bincount(word, minlength=len(words))

    def merge_long_word(self, word: str) -> np.ndarray:
        """The same merges in the same order, one at a time from a heap."""
        code = np.array([*map(ord, word)], dtype=np.int64)
        symbol, n = self.char_symbol[code].tolist(), len(word)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        pair = self._pair(self.char_symbol[code[:-1]], self.char_symbol[code[1:]])
        none = len(self.pair_keys)
        queue = [(int(self.pair_ranks[p]), i, int(p), symbol[i], symbol[i + 1]) for i, p in enumerate(pair) if p != none]
        heapq.heapify(queue)
        gone = [False] * n
        while queue:
            _, i, p, left, right = heapq.heappop(queue)
            j = after[i]
            if gone[i] or j >= n or symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], gone[j], after[i] = int(self.pair_ids[p]), True, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and symbol[a] >= 0 and symbol[b] >= 0:
                    key = symbol[a] * int(self.base) + symbol[b]
                    q = int(np.searchsorted(self.pair_keys, key))
                    if q < none and self.pair_keys[q] == key:
                        heapq.heappush(queue, (int(self.pair_ranks[q]), a, q, symbol[a], symbol[b]))
        kept = np.flatnonzero(~np.array(gone))
        return self._with_bytes(np.array(symbol, dtype=np.int64)[kept], code[kept], kept)[0]

    def _with_bytes(self, symbol: np.ndarray, code: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the ids of their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.size))
        if not len(odd):
            return symbol, word
        width = np.ones(len(symbol), dtype=np.int64)
        c = code[odd]
        width[odd] = 1 + (c >= 0x80) + (c >= 0x800) + (c >= 0x10000)
        data = c.astype("<u4").tobytes().decode("utf-32-le").encode()
        out = np.repeat(symbol, width)
        out[np.repeat(np.isin(np.arange(len(symbol)), odd), width)] = self.bytes[np.frombuffer(data, dtype=np.uint8)]
        return out, np.repeat(word, width)

    @lru_cache(maxsize=4096)
    def space_run(self, n: int) -> tuple[int, ...]:
        """Ids of ``n`` spaces in a row: the leftmost pair that forms a piece merges first."""
        done: list[int] = []
        runs: list[int] = []  # lengths still open, left to right; all pieces of spaces rank alike
        longest = max(map(len, self.space_ids))
        left = n
        while left or len(runs) > 1:
            # All merges happen among the first open runs, so a few are looked at at a time.
            while left and len(runs) < 3:
                runs.append(1)
                left -= 1
            for k in range(len(runs) - 1):
                if SPACE * (runs[k] + runs[k + 1]) in self.space_ids:
                    runs[k:k + 2] = [runs[k] + runs[k + 1]]
                    break
            else:
                done.append(runs.pop(0))
            if runs and runs[0] == longest:
                done.append(runs.pop(0))
        return tuple(self.space_ids[SPACE * k] for k in [*done, *runs])

    def _learn_plain(self, words: list[str]) -> None:
        """Adds words with one space before them."""
        symbol, count = self.merge_words([SPACE + w for w in words])
        self._store(words, symbol, count)

    def _learn_odd(self, word: str) -> None:
        """Adds a very long word, or one with more spaces before it."""
        bare = word.lstrip(" ")
        spaces = 1 + len(word) - len(bare)
        ids = self.merge_long_word(SPACE + bare) if len(bare) > LONG_WORD else self.merge_words([SPACE + bare])[0]
        if spaces > 1:
            # The last space stays with the word if it merged into it, else it belongs to the run.
            own = ids[0] != self.space_ids[SPACE]
            ids = np.concatenate([self.space_run(spaces - own), ids if own else ids[1:]]).astype(np.int64)
        self._store([word], ids, np.array([len(ids)]))

    def _store(self, words: list[str], ids: np.ndarray, count: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.parts.append((ids.astype(np.int32), count))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text; no end ids."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.forget()
        split = [self._words(t.replace(SPACE, " ")) for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        if new:
            odd = [w for w in new if w[:1] == " " or len(w) > LONG_WORD]
            plain = list(new.difference(odd))
            for k in range(0, len(plain), 50_000):
                self._learn_plain(plain[k:k + 50_000])
            for w in odd:
                self._learn_odd(w)
            self.flat = np.concatenate([self.flat, *(ids for ids, _ in self.parts)])
            self.count = np.concatenate([self.count, *(count for _, count in self.parts)])
            self.start = np.cumsum(self.count) - self.count
            self.parts = []
        sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        numbers = np.fromiter((self.known[w] for words in split for w in words), dtype=np.int64, count=sizes.sum())
        count = self.count[numbers]
        ends = np.cumsum(count)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
        ids = self.flat[np.repeat(self.start[numbers], count) + within]
        text_ends = np.r_[0, ends][np.cumsum(sizes)] if len(sizes) else sizes
        return ids, np.diff(text_ends, prepend=0)

    def _words(self, text: str) -> list[str]:
        """Words without the one space that stands before each; further spaces stay."""
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in self.units.findall(" " + text)]
        return text.split(" ")

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.flat = np.zeros(0, dtype=np.int32)
        self.count = self.start = np.zeros(0, dtype=np.int64)
