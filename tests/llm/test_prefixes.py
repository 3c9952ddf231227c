"""The tree of common beginnings against a slow version."""

import hashlib
import random
import zlib
from collections import defaultdict

from firmlake.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def slow_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    cut = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    built = {c: own.get(c - c % 100, [])[:cut[c]] + turns[cut[c]:] for c, turns in own.items()}
    nodes = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in nodes:
        if path:
            children[path[:-1]] += 1
    for path, convs in nodes.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(convs), len(path), min(nodes[path[:-1]]) if path else -1, len(convs), children.get(path, 0), leaves[path], saved[path],
                   hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(built[c]) == len(path)))).encode()).hexdigest())
                  for path, convs in nodes.items())


def tree(spark, rows):
    turns = prefixes.numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = prefixes.prefix_tree(prefixes.with_shared_openings(turns)).collect()
    return sorted(tuple(-1 if x is None else x for x in r) for r in got)


def test_tree_equals_slow_version(spark, monkeypatch):
    # Made-up chat of very few different turns, so that conversations share beginnings.
    monkeypatch.setattr(prefixes, "RUN", 4)
    monkeypatch.setattr(prefixes, "IDS_IN_A_PIECE", 16)
    rng = random.Random(4)
    rows = []
    for conv in [*range(0, 60), *range(100, 140), *range(205, 230), 1000]:
        for turn in range(rng.choice([1, 1, 2, 3, 4, 8, 9, 21])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "hi", "é中", "", None]), "x"))
    rows += [(conv, turn, "user", "same", "x") for conv in range(300, 340) for turn in range(16)]
    rows += [(None, 1, "user", "no id", "x"), (7, None, "user", "no turn", "x"), (7, None, "assistant", "no turn", "x"), (8, 0, "user", "w" * 70_000, "x")]
    rows += [r for r in rows if r[0] == 5]
    assert tree(spark, rows) == slow_tree(rows)


def test_small_trees(spark):
    assert tree(spark, []) == []
    assert tree(spark, [(None, 1, "user", "a", "x")]) == []
    short = next(c for c in range(101, 200) if zlib.crc32(str(c).encode()) % 6 > 1)
    for rows in ([(short, 0, "user", "gone", "x")], [(0, 0, None, None, None)], [(short, 0, "user", "gone", "x"), (0, 0, "user", "b", "x"), (0, 1, "user", "c", "x")]):
        assert tree(spark, rows) == slow_tree(rows)
