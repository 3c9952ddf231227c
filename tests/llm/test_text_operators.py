"""The text operators against slow versions, round trips and held-out accuracy, on small made-up tables with odd rows."""

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash

from firmlake.llm import encoding, language, mixing, neighbours, quality, sharding, simhash, transcripts, urlfilter
from firmlake.llm.pieces import PieceEncoder
from firmlake.llm.queries import piece_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "  two  spaces ", "a\nb\n\na", "É ß 中文 \U0001f600 <s>", "x " * 3000, "w" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"{rng.choice('abcdefgh')}{k}" for k in range(200)]
    texts = [*ODD, *(" ".join(rng.choice(words) for _ in range(rng.randint(5, 90))) for _ in range(150))]
    for text in texts[20:60]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts += [text, " ".join(parts)]
    rows = [(k, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", "Z", None]), "z") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(6)


def test_pieces_equal_library():
    model = piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    parts = [*"  \n\t aaeinthé.ßç中▁<>0x", "the", "</s>", "<0x0A>", "   ", "ing", "http://"]
    texts = [t or "" for t in ODD] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += [" " * n + w for n in range(1, 70) for w in ("", "a", "é", "the")]
    ids, count = PieceEncoder(model).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == library.encode(texts)


def test_encoding_round_trip(docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in encoding.encode_documents(docs, piece_model()).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_eos=True) and r.decoded == (texts[r.doc_id] or "")


def slow_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs):
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.collect()}
    group = {d: d for d in prints}
    for _ in range(len(prints)):
        new = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 2048])
def test_crowded_anchor(monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(2)
    fp = np.unique(np.concatenate([b ^ (1 << rng.integers(0, 63, (40, 3))).sum(axis=1) for b in rng.integers(0, 1 << 62, 5)]))
    a, b = simhash._hot_run(fp.view(np.uint64), np.arange(len(fp)), 3)
    near = np.nonzero(np.bitwise_count(fp[:, None] ^ fp) <= 3)
    assert [sorted(x) for x in map(np.ndarray.tolist, simhash._roots(a, b))] == \
        [sorted(x) for x in map(np.ndarray.tolist, simhash._roots(*near))]


def test_quality_counts(docs):
    def slow(text):
        words, text = WORD.findall(text or ""), text or ""
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 5)} if len(words) < 500 \
            else set(range(len(words)))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))

    texts = {r.doc_id: r.text for r in docs.collect()}
    got = quality.judge(docs, piece_model()).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == \
        {d: slow(t) for d, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got)


def made_up_prose(rng, n):
    """Words of made-up syllables, some far more frequent than others, in sentences and lines."""
    parts = "the and ing er ou tion st re ha ly ed on".split()
    words = ["".join(parts[k // 12 ** i % 12] for i in range(1 + (k > 11) + (k > 155))) for k in range(1500)]
    drawn = rng.choices(words, [1 / (k + 20) for k in range(1500)], k=n)
    return " ".join(w + rng.choice([".", ".\n", ","]) if rng.random() < 0.12 else w for w in drawn)


def test_quality_keeps_long_text(spark):
    rng = random.Random(8)
    rows = [(k, made_up_prose(rng, rng.randint(40, 900)), "en") for k in range(150)] + [(900, made_up_prose(rng, 150_000), "en")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), piece_model()).collect()}
    assert got[900].n_tokens > 300_000 and got[900].kept
    assert sum(got[k].kept for k in range(150)) >= 149


def test_quality_tells_noise_from_prose(spark):
    rng = random.Random(9)
    texts = [made_up_prose(rng, rng.randint(60, 900)) for _ in range(300)]
    # Deliberately corrupted for the test: stray marks after most words, or cells of a table without sentences.
    marked = [" ".join(w + rng.choice(["***", "%%%", "&&&", "$$$", "###", ""]) for w in t.split()) for t in texts[:15]]
    cells = [" | ".join(t.split()) for t in texts[15:30]]
    rows = [(k, t, "en") for k, t in enumerate(texts[30:] + marked + cells)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), piece_model()).collect()}
    assert not any(r.base_failed for r in got.values())
    assert sum(got[k].kept for k in range(270)) >= 268
    assert sum(got[k].kept for k in range(270, 300)) <= 3


def test_quality_of_small_and_uniform_languages(spark):
    rng = random.Random(10)
    lines = [made_up_prose(rng, rng.randint(60, 400)).replace("\n", "") for _ in range(102)]
    # Deliberately corrupted for the test: rare characters between the words, and stray marks after them.
    rare = " ".join(w + " \U00013000\U00013001" for w in lines[100].split())
    marked = " ".join(w + rng.choice(["***", "%%%", "&&&"]) for w in lines[101].split())
    rows = [*((k, t, "en") for k, t in enumerate(lines[:100])), (200, rare, "en"), (201, marked, "xx"), (202, lines[101], "yy")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), piece_model()).collect()}
    assert got[200].byte_share_distance > 12 and not got[200].kept
    assert not got[201].kept and got[202].kept
    assert [quality.script_of(t) for t in ("", "1 \U0001f600", "aé я", "中文 a", "ひら中")] == ["other", "other", "latin", "han", "kana"]


def test_mix(docs):
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    rows = mixing.taken_words(mixing.mix(docs, slot_words=500)).collect()
    assert {r.doc_id: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    for target, size in {(r.target, r.source_size) for r in rows}:
        assert abs(sum(r.taken for r in rows if (r.target, r.source_size) == (target, size)) - target) <= 1
    assert all((r.first_slot is None) == (r.taken == 0) for r in rows)
    mixed = mixing.mixed_documents(docs, slot_words=500)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    first = {}
    for r in mixing.mix(docs, slot_words=500).where("words > 0").collect():
        key = r.doc_id, r.repeat
        first[key] = min(first.get(key, (r.slot, r.repeat, r.position)), (r.slot, r.repeat, r.position))
    assert [r.doc_id for r in mixed.collect()] == [d for d, _ in sorted(first, key=lambda k: (first[k], k[0]))]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_equal_a_plain_loop(spark):
    sizes = {"a": 10, "b": 40_000, "B": 900, "é": 7000, "z": 0, None: 30_000}
    names = sorted(filter(None, sizes)) + [None]
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    want, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in want]
        left = (total - sum(want.values())) / sum(weights[s] for s in free) if free else 0
        full = {s: 3.0 * sizes[s] for s in free if left * weights[s] > 3 * sizes[s]}
        if not full:
            break
        want |= full
    want |= {s: left * weights[s] for s in free}
    sized = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long")
    targets = mixing.source_targets(sized, (1, 2, 3), 3).checkpoint()
    got = {r.source: r.target for r in targets.collect()}
    assert got == pytest.approx(want)
    # In every stretch of the schedule each source has its share of the slots, give or take a few.
    slots = [r.source for r in mixing.schedule(targets, 100).orderBy("slot").collect()]
    for start in range(0, len(slots) - 60, 7):
        for source in set(slots):
            assert abs(slots[start:start + 60].count(source) - 60 * want[source] / sum(want.values())) < 4


@pytest.mark.parametrize("crowd", [8, 1000])
def test_shards_keep_equal_texts_together(spark, monkeypatch, crowd):
    monkeypatch.setattr(sharding, "CROWD", crowd)
    # Made-up texts: groups of copies next to single ones.
    texts = [f"copy {g}" for g in range(60) for _ in range(2 + g % 9)] + ["many"] * 90 + [f"single {k}" for k in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    where = {}
    for r in sharding.shard_documents(docs, 8).collect():
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) <= 7


def test_odd_columns_and_signs(spark):
    parsed = transcripts.parse_transcripts(spark.createDataFrame([("User: hi", 3)], "text string, `my col` int")).first()
    assert parsed["my col"] == 3
    network = language.ByteNetwork(["aa", "bb"])
    signs = spark.createDataFrame([(1, "½ ² 3 _"), (2, "a"), (3, None), (4, "")], "doc_id long, text string")
    assert {r.doc_id for r in language.identify(signs, network).where("lang_pred = 'und'").collect()} == {1, 3, 4}


def test_unclosed_scripts_take_one_pass(spark):
    html = ["<script" * 300_000, "<" * 2_000_000, "good text " * 30 + "<script>x = '" + "#" * 500, "<b>" + "#*" * 200 + "</b>"]
    pages = spark.createDataFrame([(k, "http://a.b/", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    assert [r.good for r in urlfilter.page_outcomes(pages).collect()] == [0, 1, 1, 0]


def test_shards(docs):
    rows = sharding.shard_documents(docs, 8).collect()
    slots = [sorted(r.slot for r in rows if r.shard == k) for k in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert len(rows) == docs.count()


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 24))
    x[700:1000] = x[7]
    rows = [(k, v) for k, v in enumerate(x.tolist())] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    hits = total = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in mine] == list(range(1, 21)) and np.allclose([s for *_, s in mine], score[[v for _, v, _ in mine]])
        hits += sum(s >= np.sort(score)[-20] - 1e-9 for *_, s in mine)
        total += 20
    assert hits / total >= 0.9 and len(got) == total


def test_far_vectors_are_abandoned_early():
    rng = np.random.default_rng(8)
    centre = rng.normal(size=(20, 64))
    x = centre[rng.integers(0, 20, 3000)] + 0.7 * rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    i, j, read = neighbours.scan(x[:100], x, rotation, 21)
    assert read < 0.7 * 100 * 3000 * 64
    found, best = set(zip(i.tolist(), j.tolist())), np.argsort(-(x[:100] @ x.T), axis=1)[:, :21]
    assert np.mean([(q, r) in found for q in range(100) for r in best[q].tolist()]) > 0.95


def test_language_held_out(spark):
    rng = random.Random(6)
    # Made-up languages: different syllables.
    kinds = {"aa": ["ba", "ka", "lo"], "bb": ["sch", "ung", "ei"], "cc": ["é", "oi", "eux"]}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(60)), lang) for k, lang in enumerate(list(kinds) * 60)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "aa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(frame, language.fit_languages(frame.where("doc_id < 90"))).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows[90:]]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())


def test_urls(spark):
    urls = [None, "no url", "http://A.Example.NET/en/x?q#f", "http://example.net", "http://x.net/", "https://fr.org/fr/", "http://a.b.com?x/y"]
    bad, good = [f"http://bad.com/{k}" for k in range(60)], [f"http://good.com/{k}" for k in range(60)]
    pages = spark.createDataFrame([*enumerate(urls + bad + good)], "page_id long, url string")
    labelled = spark.createDataFrame([("bad.com", 0)] * 60 + [("good.com", 1)] * 60 + [("good.com", None)], "host string, good int")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r.page_id: r for r in urlfilter.judge_urls(pages, labelled, rules).collect()}
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"), ("example.net", "", None),
        ("x.net", "/", "net/"), ("fr.org", "/fr/", "org/fr/"), ("a.b.com", "", None)]
    assert {got[k].verdict for k in range(7, 67)} == {"block"} and {got[k].verdict for k in range(67, 127)} == {"allow"}


def test_transcripts(spark):
    # Made-up chat.
    text = "System: Be kind.\nUser: What is it?\nIt is red.\nAssistant: A rose.\n\nAnd why?\nAssistant: Light."
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x")] + [(k, text, "x") for k in range(4, 30)]
    got = {r.id: r for r in transcripts.parse_transcripts(spark.createDataFrame(rows, "id long, text string, chat string")).collect()}
    assert [t.role for t in got[1].turns] == ["system", "user", "assistant", "user", "assistant"]
    assert got[1].turns[1].text == "What is it?\nIt is red." and got[2].chat == got[3].chat == ""


def test_transcripts_keep_paragraphs():
    # Made-up chat.
    code = "Use this:\n\ndef f():\n    a = 1\n  \n\n    return a\n\nIt gives one."
    text = f"\n\nUser: I have a list.\n\nIt is long.\n\nAssistant:\n\n{code}\n\n\nUser: Thanks.\n\n"
    assert transcripts.turns(text, *transcripts.logs(*transcripts.first_guess())) == \
        [("user", "I have a list.\n\nIt is long."), ("assistant", code), ("user", "Thanks.")]
