"""The operators over stored tables: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import encoding, language, mixing, neighbours, phrases, prefixes, quality, sharding, simhash, topk, urlfilter


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece vocabulary at ``path``, or the public one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, bits=3) \
        .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of what they decode to."""
    return encoding.encoding_digests(read(spark, folder, "documents"), piece_model())


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict, by an example list of rules and the hosts' reputation."""
    pages = read(spark, folder, "pages")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return urlfilter.judge_urls(pages, urlfilter.page_outcomes(pages), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a network trained on two thirds of the documents; the others are held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(read(spark, folder, "embeddings"), k=20, every=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return quality.judge(read(spark, folder, "documents"), piece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size and how many of its words a mix of weights 1, 2, 3 takes."""
    return mixing.taken_words(mixing.mix(read(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight and its place there; adding a shard deals all documents anew."""
    return sharding.shard_documents(read(spark, folder, "documents"), 8) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest whole-number inner products of every fiftieth vector."""
    return topk.top_scores(read(spark, folder, "embeddings"), k=5, every=50).withColumn("rank", F.col("rank").cast("int"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of the conversations, which share openings by the hundred, and what it would save to share them."""
    turns = prefixes.numbered_turns(read(spark, folder, "conversations"))
    return prefixes.prefix_tree(prefixes.with_shared_openings(turns))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in every language."""
    return phrases.collocations(read(spark, folder, "documents"), most=2000, least=30)
