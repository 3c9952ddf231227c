"""From raw documents to token ids: quality rules, line and near-duplicate removal, mixing, encoding.

``STAGES`` lists the steps; ``run`` applies them to the stored documents.  Every
stage takes the session, the documents that the stage before it left, and the
folder of the stored tables.  Between stages the documents are written as
Parquet below the shared checkpoint folder and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import encoding, linededup, mixing, quality, simhash
from firmlake.llm.queries import piece_model
from firmlake.session import checkpoint_dir


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.kept_documents(docs, piece_model())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that match an earlier line."""
    return linededup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encoding.encode_documents(docs, piece_model()).select("doc_id", "ids")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``<sf_dir>/documents.parquet``."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
