"""Collocations against a slow version, and the filters that count them against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from firmlake.llm import phrases, quotient


def test_filters_count_exactly():
    rng = np.random.default_rng(1)
    for bits in (1, 9, 32, 64):
        left, right = (rng.integers(0, min(1 << bits, 40), 3000).astype(np.uint64) for _ in range(2))
        back = quotient.restore(*quotient.permute(left, right, bits), bits)
        assert (back[0] == left).all() and (back[1] == right).all()
        parts = defaultdict(list)
        shard_bits = min(3, bits)
        for some in np.array_split(np.arange(3000), 7):
            entries = quotient.counted(*quotient.permute(left[some], right[some], bits), np.ones(len(some), dtype=np.uint64))
            for shard, *filters in quotient.shards_of(entries, bits, shard_bits):
                parts[shard].append(filters)
        got = Counter()
        for shard, filters in parts.items():
            quo, rest, times = quotient.merged(shard, filters, bits, shard_bits)
            a, b = quotient.restore(quo, rest, bits)
            got.update(dict(zip(zip(a.tolist(), b.tolist()), times.tolist())))
        assert got == Counter(zip(left.tolist(), right.tolist()))


def slow_collocations(rows, most, least):
    size, times = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        size[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            times[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in times.items():
        common = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in common.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        best = []
        for p, a in common.items():
            if 100 * covered[p] < 80 * a:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, size[lang], -score))
    return sorted(out)


def test_collocations_equal_slow_version(spark, monkeypatch):
    # Made-up texts of few words, so that phrases repeat.
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 500)
    monkeypatch.setattr(phrases, "SHARD_ENTRIES", 300)
    rng = random.Random(5)
    words = ["a", "B", "b", "new", "York", "city", "é", "É", "x\x01", "中文", "the", "of", "\x0e"]
    texts = [None, "", " \t ", "new york city hall " * 40, "one. two, three; four", "a b" * 3000, "w" * 9000, "...", "new york\x0bcity new york"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(1, 80))) for _ in range(300)]
    rows = [(k, t, rng.choice(["en", "en", "fr", None, "und"]), "z") for k, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, word string").repartition(5)
    for most, least in ((10_000, 4), (7, 30)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, most, least).collect())
        assert got == slow_collocations([(r[2], r[1]) for r in rows], most, least)
        assert len(got) > 10
    assert phrases.collocations(docs, least=10 ** 6).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
