"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window of bytes; each gives its largest
response, and a softmax layer turns these into language probabilities.  A text
is cut into windows of fixed length, all of them are judged, and their
probabilities are averaged.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.textbatch import map_texts

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
TRAIN_DOCUMENTS = 400  # per language
TRAIN_WINDOWS = 4  # per document
STEPS = 400


def windows(text: bytes) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text, dtype=np.uint8)
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, dtype=np.uint8)
    out[:len(data)] = data
    return out.reshape(-1, WINDOW)


class ByteNetwork:
    """``filters[w][o]`` holds the weight of each byte at offset ``o`` for all filters of width ``w``."""

    def __init__(self, languages: list[str], seed: int = 42):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """The filters with the weights of two neighbouring bytes added up, so that half as many have to be fetched."""
        return {w: [(table[o][:, None] + table[o + 1]).reshape(-1, FILTERS) if o + 1 < w else table[o] for o in range(0, w, 2)]
                for w, table in self.filters.items()}

    def pool(self, x: np.ndarray, tables: dict[int, list[np.ndarray]] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of every filter in each window; without ``tables`` of pairs, also where it lies."""
        pooled, at = [], []
        single = x.T.astype(np.intp)  # places first: the maximum then runs over long rows
        pair = single[:-1] * 256 + single[1:]
        for w, parts in (tables or self.filters).items():
            n, step = x.shape[1] - w + 1, 2 if tables else 1
            response = None
            for k, part in enumerate(parts):
                found = np.take(part, (pair if len(part) > 256 else single)[k * step:k * step + n], axis=0, mode="clip")
                response = found if response is None else np.add(response, found, out=response)
            pooled.append(response.max(axis=0))
            if tables is None:
                at.append(response.argmax(axis=0))
        return np.concatenate([*pooled, np.ones((len(x), 1), dtype=np.float32)], axis=1), at

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The share of every language in each window."""
        tables = self.pair_tables()
        return self._softmax(np.concatenate([self.pool(x[k:k + 64], tables)[0] for k in range(0, len(x), 64)]) @ self.out)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, rate: float = 0.01, seed: int = 42) -> None:
        """Adam steps on random batches of windows; only the place of a filter's largest response gets a gradient."""
        rng = np.random.default_rng(seed)
        weights = [self.out, *self.filters.values()]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), 128)
            batch, (pooled, at) = x[pick], self.pool(x[pick])
            error = self._softmax(pooled @ self.out)
            error[np.arange(len(pick)), y[pick]] -= 1
            error /= len(pick)
            back = error @ self.out[:-1].T
            gradients = [pooled.T @ error]
            for k, (w, table) in enumerate(self.filters.items()):
                g, part = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for o in range(w):
                    np.add.at(g[o], (np.take_along_axis(batch, at[k] + o, axis=1), np.arange(FILTERS)), part)
                gradients.append(g)
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def fit_languages(labelled: DataFrame) -> ByteNetwork:
    """Trains on ``(doc_id, text, lang)``: of each language at most ``TRAIN_DOCUMENTS`` documents, chosen by a hash
    of their ids, and of each of these a few windows at random places.

    Only about three times as many documents reach the ranking, whatever the size of the table.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = usable.groupBy("lang").agg(F.count("*").alias("_count"))
    early = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5 <= 3.0 * TRAIN_DOCUMENTS / F.col("_count")
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    room = F.greatest(F.length("text") - WINDOW, F.lit(1))
    cuts = F.transform(F.sequence(F.lit(1), F.lit(TRAIN_WINDOWS)),
                       lambda i: F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id", i), room) + 1).cast("int"), F.lit(WINDOW)))
    # The windows are cut out before the ranking, so that whole texts are never shuffled.
    # The counts are sent to all tasks: one row per language, of each of which the driver gets windows to train on.
    rows = usable.join(F.broadcast(counts), "lang").where(early).select("lang", "doc_id", cuts.alias("_cuts")) \
        .withColumn("_n", F.row_number().over(chosen)).where(F.col("_n") <= TRAIN_DOCUMENTS) \
        .select("lang", F.explode("_cuts").alias("cut")).orderBy("lang", "cut").toPandas()
    languages = sorted(rows.lang.unique())
    network = ByteNetwork(languages)
    if len(languages) > 1:
        x = np.concatenate([windows(c.encode()[:WINDOW] or b" ") for c in rows.cut])
        network.train(x, np.searchsorted(languages, rows.lang))
    return network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document, from the whole text only.

    ``und`` with score 0 stands for a NULL text or one without a letter, and for
    all texts if the network knows no language.
    """
    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column(1).to_pylist()
        known = [k for k, t in enumerate(texts) if t and network.languages and any(map(str.isalpha, t))]
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        if known:
            data = [texts[k].encode() for k in known]
            cut = [windows(d) for d in data]
            last = np.cumsum([len(x) for x in cut]) - 1
            weight = np.full(last[-1] + 1, float(WINDOW))
            weight[last] = [len(d) - WINDOW * (len(x) - 1) for d, x in zip(data, cut)]
            parts = network.probabilities(np.concatenate(cut)) * weight[:, None]
            shares = np.add.reduceat(parts, np.r_[0, last[:-1] + 1]) / np.array([len(d) for d in data])[:, None]
            for k, share in zip(known, shares):
                names[k], scores[k] = network.languages[int(share.argmax())], min(1.0, float(share.max()))
        return {"doc_id": batch.column(0), "lang_pred": names, "score": scores}

    return map_texts(docs.select("doc_id", "text"), work,
                     f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")
