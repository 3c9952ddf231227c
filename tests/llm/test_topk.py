"""The highest scores against a search through all of them."""

import numpy as np

from firmlake.llm import topk


def slow_top(rows, k, every):
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_top_scores_equal_slow_version(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 5)
    monkeypatch.setattr(topk, "TILE_SCORES", 300)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((150, 6)).round(2).tolist()
    vectors += [vectors[3]] * 60 + [[0.0] * 6] * 20 + [None, [None, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [], [1.0], [2e11, -3e11], [0.5] * 9]
    rows = [(i - 7, v, 1.0) for i, v in enumerate(vectors)] + [(None, [1.0] * 6, 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").repartition(6)
    for k, every in ((5, 10), (1, 50), (400, 40)):
        assert sorted(map(tuple, topk.top_scores(table, k, every).collect())) == slow_top(rows, k, every)
    assert topk.top_scores(table.limit(0)).count() == 0
    lone = topk.top_scores(table.where("vec_id = 0"))
    assert lone.count() == 0 and lone.columns == ["query_id", "rank", "vec_id", "score"]
