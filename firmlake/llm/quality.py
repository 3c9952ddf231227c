"""Quality rules: word and line counts, and how well a public vocabulary fits a text.

Text that a tokeniser trained on ordinary writing splits into unusually short or
long pieces, mostly into single bytes, or into very few different pieces is
rarely prose.  What is usual differs between languages, so the limits are bands
taken from all documents of a language (or of a script, where no language is
known).  A short text strays further from the usual value by chance, so a
document's distance from its language's median is multiplied by the square root
of its number of tokens before it is compared with the quartiles of that value.
Beyond ``STEADY_TOKENS`` tokens chance hardly matters, since texts differ in
themselves, and the factor stays the same: length alone rejects no text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.pieces import encoder_for
from firmlake.llm.textbatch import map_texts
from firmlake.session import checkpoint_dir

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Tokens of a window for the entropy, and the number from which distances are no longer scaled up.
ENTROPY_TOKENS = 128
STEADY_TOKENS = 1024

# Letters outside these scripts count as "other".
SCRIPTS = {
    "latin": re.compile("[A-Za-zÀ-ɏ]"), "cyrillic": re.compile("[Ѐ-ӿ]"),
    "greek": re.compile("[Ͱ-Ͽ]"), "arabic": re.compile("[؀-ۿ]"),
    "han": re.compile("[一-鿿]"), "kana": re.compile("[぀-ヿ]"),
    "hangul": re.compile("[가-힯]"), "devanagari": re.compile("[ऀ-ॿ]"),
}
# The number of the script of every UTF-16 unit.
SCRIPT_OF_UNIT = np.full(1 << 16, len(SCRIPTS), dtype=np.uint8)
for _number, _letters in enumerate(SCRIPTS.values()):
    SCRIPT_OF_UNIT[[*map(ord, _letters.findall("".join(map(chr, range(0xD800)))))]] = _number

# Rejection bands: the largest scaled distance below and above the median, in
# distances between the quartiles.  The lower ones keep every clean text of a
# labelled half, the entropy's with some room: 0 of its 1,696 clean and 127 of its 136
# noisy texts go, and 0 of 1,634 and 155 of 165 in the half held out.  The upper ones
# are for texts in unknown characters, of which the labelled ones have none.
BANDS = {"chars_per_token": (6.0, 8.0), "byte_share": (None, 12.0), "token_entropy": (2.5, None)}
# Distances between the quartiles count as at least these, a little less than in ordinary
# prose, so that texts which all fit alike, such as single lines without any byte pieces,
# still have a band.
SMALLEST_SPREADS = {"chars_per_token": 1.5, "byte_share": 0.12, "token_entropy": 0.28}
FEWEST_TEXTS = 20

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
FERTILITY = "n_tokens long, chars_per_token double, byte_share double, token_entropy double"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    total = reach = 0
    for at, window in enumerate(windows):
        if count[window] > 1:
            total += at + WINDOW - max(at, reach)
            reach = at + WINDOW
    return total


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one text."""
    words = text.encode().split()  # splits at exactly the six characters of SPACES
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def script_of(text: str) -> str:
    """The script with the most letters in the text."""
    units = np.frombuffer(text.encode("utf-16-le"), dtype="<u2")
    counts = sum((np.bincount(SCRIPT_OF_UNIT[units[k:k + (1 << 20)]], minlength=len(SCRIPTS) + 1)
                  for k in range(0, len(units), 1 << 20)), np.zeros(len(SCRIPTS) + 1, dtype=int))[:-1]
    return [*SCRIPTS][counts.argmax()] if counts.any() else "other"


def token_entropy(ids: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Every text's mean entropy over windows of ``ENTROPY_TOKENS`` tokens, as a share of the largest possible.

    ``ids`` holds the tokens of all texts, ``count`` the number of each text's.
    The windows cover the whole text; the last one ends with it and may overlap
    the one before.  A shorter text is one window.
    """
    length, windows = np.minimum(count, ENTROPY_TOKENS), -(-count // ENTROPY_TOKENS)
    text = np.repeat(np.arange(len(count)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(count) - count)[text] + np.minimum(number * ENTROPY_TOKENS, (count - length)[text])
    total = length[text]
    window = np.repeat(np.arange(len(text)), total)
    at = np.arange(len(window)) + np.repeat(start - np.cumsum(total) + total, total)
    pairs, times = np.unique(window * size + ids[at], return_counts=True)
    share = times / total[pairs // size]
    entropy = np.bincount(pairs // size, -share * np.log2(share), minlength=len(text)) / np.log2(np.maximum(total, 2))
    return np.bincount(text, entropy, minlength=len(count)) / np.maximum(windows, 1)


def fertility(texts: list[str], model: bytes) -> dict[str, np.ndarray]:
    """The values of ``FERTILITY``; a text without tokens has zeros.

    A ``token_entropy`` of 1 means that no token repeats within a window.
    """
    encoder = encoder_for(model)
    ids, count = encoder.encode(texts)
    text = np.repeat(np.arange(len(texts)), count)
    total = np.maximum(count, 1)
    in_bytes = np.bincount(text, np.isin(ids, encoder.bytes), minlength=len(texts))
    chars = np.array([len(t) for t in texts])
    return {"n_tokens": count, "chars_per_token": chars / total, "byte_share": in_bytes / total,
            "token_entropy": token_entropy(ids, count, encoder.size)}


def measure(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``group_key`` (language, else script), ``script_key``, word counts and tokeniser fertility of every text."""
    def work(batch: pa.RecordBatch) -> dict:
        ids, texts, langs = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        texts = [t or "" for t in texts]
        counts = zip(*map(text_counts, texts))
        names = [part.split()[0] for part in COUNTS.split(",")]
        scripts = [f"script:{script_of(t)}" for t in texts]
        keys = [lang or script for lang, script in zip(langs, scripts)]
        return {"doc_id": ids, "group_key": keys, "script_key": scripts, **dict(zip(names, map(list, counts))), **fertility(texts, model)}

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return map_texts(docs.select("doc_id", "text", lang.alias("lang")), work,
                     f"doc_id {dict(docs.dtypes)['doc_id']}, group_key string, script_key string, {COUNTS}, {FERTILITY}")


def scaled_distances(measured: DataFrame) -> DataFrame:
    """Adds ``<measure>_distance``: how far each measure lies from its language's median, in units of the band.

    A language of fewer than ``FEWEST_TEXTS`` texts is judged by all texts in the same script.
    """
    usual = measured.where(F.col("n_words") >= MIN_WORDS) \
        .withColumn("_key", F.explode(F.array_distinct(F.array("group_key", "script_key"))))
    medians = usual.groupBy("_key").agg(F.count("*").alias("_texts"), *(
        F.percentile_approx(m, 0.5, 1000).alias(f"{m}_median") for m in BANDS))

    def strayed(m: str):
        return (F.col(m) - F.col(f"{m}_median")) * F.sqrt(F.least("n_tokens", F.lit(STEADY_TOKENS)))

    # The joined tables have one row per language or script.
    spreads = usual.join(F.broadcast(medians), "_key").groupBy("_key").agg(*(
        F.percentile_approx(strayed(m), [0.25, 0.75], 1000).alias(m) for m in BANDS)) \
        .select("_key", *(F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(least)).alias(f"{m}_spread")
                          for m, least in SMALLEST_SPREADS.items()))
    large = medians.where(F.col("_texts") >= FEWEST_TEXTS).select(F.col("_key").alias("_large"))
    return measured.join(F.broadcast(large), F.col("group_key") == F.col("_large"), "left") \
        .withColumn("_key", F.when(F.col("_large").isNotNull(), F.col("group_key")).otherwise(F.col("script_key"))) \
        .join(F.broadcast(medians.join(spreads, "_key")), "_key", "left") \
        .select(*(c for c in measured.columns if c != "script_key"),
                *((strayed(m) / F.col(f"{m}_spread")).alias(f"{m}_distance") for m in BANDS))


def judge(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and, if known, ``lang``; other columns are
    ignored and a repeated row is judged as often as it stands there.
    ``model`` is the content of a SentencePiece BPE model file.  A NULL or empty
    text has no words and fails the base rules (fewer than ten words, or over a
    fifth of the words in repeated five-word windows).  The measures are kept
    in a checkpoint, so texts are read once.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measure(docs, model).checkpoint()
    outside = F.lit(False)
    for m, (below, above) in BANDS.items():
        distance = F.coalesce(F.col(f"{m}_distance"), F.lit(0.0))
        outside |= (distance < -below) if below else F.lit(False)
        outside |= (distance > above) if above else F.lit(False)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scaled_distances(measured).withColumn("base_failed", failed).withColumn("kept", ~failed & ~outside)


def kept_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, all columns unchanged; rows without an id go."""
    kept = judge(docs, model).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
