"""An idempotent micro-batch sink: one committed folder per batch, latest batch wins.

``foreachBatch`` hands each micro-batch and its id to :func:`commit_batch`,
which writes the rows to a fresh folder ``batch=<id>-<token>``.  Spark's file
committer writes ``_SUCCESS`` only once the whole batch is in place, so a
batch cut off by a failure leaves no marker and is ignored.  After a restart
Spark may hand the same batch id again; readers keep exactly one committed
folder per batch id.  Nothing is ever deleted, so no earlier output can be
lost.  :func:`compact` merges the batches so far into one folder, from which
readers go on, so reading does not cover the whole history.  The streaming query's own checkpoint records which input has been
consumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_DIR = re.compile(r"^(batch|merged)=(\d+)-([0-9a-f]+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def commit_batch(df: DataFrame, out_dir: str, batch_id: int) -> str:
    """Write one micro-batch to its own folder (see module docstring) and return that folder."""
    folder = f"{out_dir.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def committed_batches(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Batch id -> one committed folder (the first by name when a batch was written twice).

    The newest merged folder stands for its batch id and all before it.
    """
    fs, jvm = _fs(spark, out_dir)
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    merged: dict[int, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        m = _BATCH_DIR.match(status.getPath().getName())
        if not (status.isDirectory() and m):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        (found if m.group(1) == "batch" else merged).setdefault(int(m.group(2)), status.getPath().toString())
    if merged:
        last = max(merged)
        found = {last: merged[last]} | {i: folder for i, folder in found.items() if i > last}
    return found


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed batch rows with their ``_batch`` id (an empty table when there are none)."""
    folders = committed_batches(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], f"{schema}, _batch bigint")
    df = spark.read.schema(schema).parquet(*folders.values())
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:batch|merged)=(\d+)-", 1).cast("bigint")
    return df.withColumn("_batch", batch)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the highest batch id (update-mode outputs carry full values)."""
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in values])


def compact(spark: SparkSession, out_dir: str, keys: list[str]) -> None:
    """Write the latest row of every key to one merged folder; the streaming jobs do so after each run."""
    folders = committed_batches(spark, out_dir)
    if len(folders) > 1:
        schema = spark.read.parquet(folders[max(folders)]).schema
        latest_per_key(read_batches(spark, out_dir, schema), keys) \
            .write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/merged={max(folders):012d}-{uuid.uuid4().hex}")
