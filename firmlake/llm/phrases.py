"""Collocations: phrases of two to four words that stand together more often than their parts would suggest.

Phrases are counted exactly in counting quotient filters of word numbers:

1. Every task writes the texts as numbers of a small dictionary of its own, a chunk at a time.
2. Spark counts the words, numbers the frequent ones, and hands every chunk the numbers
   of its words.  No task needs the whole vocabulary.  A phrase is at most as frequent as
   its words, so rare words need no number.
3. Word pairs, then phrases of three and four words made of frequent pairs, are counted
   per chunk in filters that are merged by shard.  Frequent pairs are known from a bitmap
   of fixed size; where it errs, a phrase is counted in vain.

Scores, and which phrases only occur inside longer ones, are joins of the few frequent phrases.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm import quotient
from firmlake.llm.running import running_total, shuffled
from firmlake.session import checkpoint_dir

MOST_WORDS = 4
INSIDE_PERCENT = 80  # a phrase goes if a longer one covers this share of its occurrences
SCORE_FACTOR = 2_000_000

# Bytes of a text: capitals A-Z in lower case, tabs as spaces, and every character that ends a piece as a full stop.
BYTES = bytearray(range(256))
BYTES[65:91] = range(97, 123)
BYTES[9] = 32
for mark in b".,;:!?\n\v\f\r":
    BYTES[mark] = 46
BYTES = bytes(BYTES)

CHUNK_WORDS = 2_000_000
SHARD_ENTRIES = 2_000_000
BITMAP_BITS = 27

CHUNK = "chunk string, lang string, words array<string>, times array<long>, tokens binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``CHUNK`` from ``(lang, text)``: distinct words, their counts, and texts as places in that list.

    Place 0 stands for the end of a piece.
    """
    task, number, size = TaskContext.get().partitionId(), 0, 0
    words: dict[str, defaultdict] = {}
    texts: dict[str, list[np.ndarray]] = {}

    def rows() -> pa.RecordBatch:
        tokens = {lang: np.concatenate(parts) for lang, parts in texts.items()}
        times = [np.bincount(t, minlength=len(words[lang]))[1:] for lang, t in tokens.items()]
        return pa.RecordBatch.from_arrays([
            pa.array([f"{task}-{number}-{k}" for k in range(len(tokens))]), pa.array(list(tokens), pa.string()),
            pa.array([list(words[lang])[1:] for lang in tokens], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
            pa.array(times, pa.list_(pa.int64())), pa.array([t.tobytes() for t in tokens.values()], pa.binary())],
            names=["chunk", "lang", "words", "times", "tokens"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in words:
                words[lang] = known = defaultdict()
                known.default_factory = known.__len__
                known[b"."], texts[lang] = 0, []
            found = text.as_py().encode().translate(BYTES).replace(b".", b" . ").split()
            found.append(b".")
            texts[lang].append(np.fromiter(map(words[lang].__getitem__, found), np.int32, len(found)))
            size += len(found)
            if size >= CHUNK_WORDS:
                yield rows()
                words, texts, number, size = {}, {}, number + 1, 0
    if texts:
        yield rows()


def _numbered(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
    """A chunk's texts in the vocabulary's numbers; 0 for rare words and ends of pieces."""
    langs, texts = [], []
    for lang, tokens in zip(chunk["lang"].to_pylist(), chunk["tokens"]):
        tokens = np.frombuffer(tokens.as_py(), dtype=np.int32)
        table = np.zeros(int(tokens.max()) + 1, dtype=np.uint32)
        table[numbers["place"].to_numpy() + 1] = numbers["id"].to_numpy()
        out = table[tokens]
        out = out[np.r_[True, (out[1:] != 0) | (out[:-1] != 0)]]
        langs.append(lang)
        texts.append(out.tobytes())
    return pa.table({"lang": pa.array(langs, pa.string()), "tokens": pa.array(texts, pa.binary())})


def _marks(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A place in the bitmap for every pair of words."""
    seed = np.uint64(int.from_bytes(lang.encode(), "little") % 0xFFFFFFFFFFFFFFC5)
    x = (((first << np.uint64(32)) | second) ^ seed) * quotient.FACTOR
    return ((x ^ (x >> np.uint64(31))) * quotient.FACTOR) >> np.uint64(64 - BITMAP_BITS)


def _pairs(lang: str, tokens: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    whole = (tokens[1:] != 0) & (tokens[:-1] != 0)
    return tokens[:-1][whole], tokens[1:][whole]


def _longer(lang: str, tokens: np.ndarray, bits: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of three and four words whose pairs may all be frequent, as two numbers of two words each."""
    tokens = np.r_[tokens, np.zeros(3, dtype=np.uint64)]
    mark = _marks(lang, tokens[:-1], tokens[1:])
    pair = (tokens[1:] != 0) & (tokens[:-1] != 0) & ((frequent[mark >> np.uint64(6)] >> (mark & np.uint64(63))) & np.uint64(1) != 0)
    three = np.flatnonzero(pair[:-2] & pair[1:-1])
    four = three[pair[three + 2]]
    both, width = np.r_[three, four], np.uint64(bits)
    last = np.r_[np.zeros(len(three), dtype=np.uint64), tokens[four + 3]]
    return (tokens[both] << width) | tokens[both + 1], (tokens[both + 2] << width) | last


def _count(encoded: DataFrame, phrases, least: int, bits: int, half: int, occurrences: int) -> DataFrame:
    """``(lang, left, right, times)``: pairs of numbers that ``phrases`` finds at least ``least`` times."""
    shard_bits = min(half, max(0, (occurrences // SHARD_ENTRIES).bit_length()))

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                left, right = phrases(lang, np.frombuffer(tokens.as_py(), dtype=np.uint32).astype(np.uint64), bits)
                if len(left):
                    entries = quotient.counted(*quotient.permute(left, right, half), np.ones(len(left), dtype=np.uint64))
                    shard, gaps, rest, times = zip(*quotient.shards_of(entries, half, shard_bits))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(shard), pa.string()), pa.array(shard, pa.int64()), *(pa.array(x, pa.binary()) for x in (gaps, rest, times))],
                        names=["lang", "shard", "gaps", "rest", "times"])

    def merge(group: pa.Table) -> pa.Table:
        lang = group["lang"][0].as_py()
        quo, rest, times = quotient.merged(group["shard"][0].as_py(), zip(*(group[c].to_pylist() for c in ("gaps", "rest", "times"))), half, shard_bits)
        often = times >= least
        left, right = quotient.restore(quo[often], rest[often], half)
        return pa.table({"lang": pa.array([lang] * len(left), pa.string()), "left": left.astype(np.int64), "right": right.astype(np.int64),
                         "times": times[often].astype(np.int64)})

    return encoded.mapInArrow(filters, "lang string, shard long, gaps binary, rest binary, times binary") \
        .groupBy("lang", "shard").applyInArrow(merge, "lang string, left long, right long, times long")


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases found at least ``least`` times per language, and every language's number of words.

    The first table has ``lang, words, ones, times``: the words of a phrase, how
    often each occurs by itself, and how often the phrase does.  The second has
    ``lang, n``.
    """
    spark = docs.sparkSession
    base = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(_chunks, CHUNK).write.parquet(f"{base}/chunks")
    chunks = spark.read.parquet(f"{base}/chunks")
    sizes = chunks.groupBy("lang").agg(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).checkpoint()

    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "times")).alias("place", "w")) \
        .select("chunk", "lang", "place", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    common = words.groupBy("lang", "word").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    number = running_total(common, "lang", F.lit(1), "id", *shuffled("word")).withColumn("id", F.col("id") + 1).checkpoint()
    top, occurrences = number.agg(F.max("id")).first()[0] or 1, sizes.agg(F.sum("n")).first()[0] or 0
    if top >= 1 << 32:
        raise ValueError("more than 2^32 frequent words in one language")
    bits = int(top).bit_length()

    numbers = words.join(number.select("lang", "word", "id"), ["lang", "word"]).select("chunk", "place", "id")
    spark.read.parquet(f"{base}/chunks").select("chunk", "lang", "tokens").groupBy("chunk").cogroup(numbers.groupBy("chunk")) \
        .applyInArrow(_numbered, "lang string, tokens binary").write.parquet(f"{base}/numbered")
    encoded = spark.read.parquet(f"{base}/numbered")

    pairs = _count(encoded, _pairs, least, bits, bits, occurrences).checkpoint()
    frequent = spark.sparkContext.broadcast(_bitmap(pairs))
    longer = _count(encoded, lambda lang, tokens, width: _longer(lang, tokens, width, frequent.value), least, bits, 2 * bits, 2 * occurrences)

    def split(column: str) -> list:
        return [F.shiftright(column, bits), F.col(column).bitwiseAND((1 << bits) - 1)]

    found = pairs.select("lang", F.array("left", "right").alias("ids"), "times").unionByName(
        longer.select("lang", F.filter(F.array(*split("left"), *split("right")), lambda i: i != 0).alias("ids"), "times")).checkpoint()
    named = found.select("lang", "ids", "times", F.posexplode("ids").alias("place", "id")).hint("rebalance") \
        .join(number.select("lang", "id", "word", F.col("times").alias("one")).hint("rebalance"), ["lang", "id"]) \
        .groupBy("lang", "ids", "times").agg(F.sort_array(F.collect_list(F.struct("place", "word", "one"))).alias("w"))
    return named.select("lang", F.col("w.word").alias("words"), F.col("w.one").alias("ones"), "times"), sizes


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """One bit for every frequent pair in a bitmap of ``2 ** BITMAP_BITS`` bits, whatever the number of pairs."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().astype(np.uint64) for c in ("left", "right"))
            langs = batch.column("lang").to_pylist()
            places = np.zeros(len(langs), dtype=np.uint64)
            for lang in set(langs):
                own = np.array([x == lang for x in langs])
                places[own] = _marks(lang, left[own], right[own])
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(
                (np.uint64(1) << (places & np.uint64(63))).view(np.int64))], names=["slot", "bit"])

    filled = pairs.mapInArrow(mark, "slot long, bit long").groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    out[filled.slot.to_numpy(dtype=np.int64)] = filled.bits.to_numpy(dtype=np.int64).view(np.uint64)
    return out


# Start and length of the word sequences inside a phrase that are phrases themselves.
INNER = [(start, length) for length in range(2, MOST_WORDS) for start in range(1, MOST_WORDS - length + 2)]


def collocations(docs: DataFrame, most: int = 2000, least: int = 30) -> DataFrame:
    """Every language's ``most`` best phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and split into pieces at ``. , ; : ! ?`` and line
    breaks, and these at spaces and tabs into words.  ``n`` counts a language's
    words, ``a`` a phrase, which must occur ``least`` times.  The phrase is cut
    where its two parts, found ``l`` and ``r`` times, explain it best:
    ``score = floor(2000000 * a / (l + r))`` is the smallest of all cuts, at ties the
    first.  Phrases that stand inside a longer one at 80 % or more of their places
    are left out.  Ties in score go to the more frequent phrase, then by bytes.

    A NULL language is ``und``; NULL and empty texts have no words.  Repeated rows
    count as often as they come.  Without frequent phrases the table is empty.
    """
    found, sizes = frequent_phrases(docs, least)
    phrases = found.select("lang", F.array_join("words", " ").alias("phrase"), "words", "ones", F.col("times").alias("a")).checkpoint()
    inner = F.filter(F.array(*[F.when(F.size("words") >= max(start + length - 1, length + 1), F.struct(
        F.lit(10 * start + length).alias("at"), F.array_join(F.slice("words", start, length), " ").alias("part"))) for start, length in INNER]),
        lambda x: x.isNotNull())
    parts = phrases.select("lang", "phrase", "a", F.explode(inner).alias("p")).select("lang", "phrase", "a", "p.*")
    covered = parts.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("inside"))
    counts = parts.select("lang", "phrase", "at", "part").hint("rebalance") \
        .join(phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times")).hint("rebalance"), ["lang", "part"]) \
        .groupBy("lang", "phrase").agg(F.map_from_entries(F.collect_list(F.struct("at", "times"))).alias("of"))
    cut = F.expr(f"""
        array_min(transform(transform(sequence(1, size(words) - 1), k -> struct(
            k, if(k = 1, ones[0], of[10 + k]) as l,
            if(k = size(words) - 1, ones[k], of[10 * (k + 1) + size(words) - k]) as r)),
          c -> struct((cast({SCORE_FACTOR} as decimal(8, 0)) * cast(a as decimal(20, 0))) div cast(c.l + c.r as decimal(20, 0)) as score,
                      c.k as k, c.l as l, c.r as r)))""")
    wide = "decimal(20,0)"
    kept = phrases.join(covered, ["lang", "phrase"], "left").join(counts, ["lang", "phrase"], "left") \
        .where(F.col("inside").isNull() | (F.col("inside").cast(wide) * 100 < F.col("a").cast(wide) * INSIDE_PERCENT)) \
        .select("lang", "phrase", "a", cut.alias("c")).select("lang", "phrase", "a", "c.l", "c.r", "c.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(sizes, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
