"""Numbered key batch files: one key per line, ``<prefix>_00001.txt`` onward."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import strip_unicode
from firmlake.sources.editions import current_edition


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_key_batches(batches: DataFrame, out_dir: str, prefix: str = "siret_batch",
                      key: str = "siret", extend: bool = False) -> int:
    """Write one sorted text file of keys per ``batch_id`` and return the number of files."""
    return write_by_batch(batches.select("batch_id", key), out_dir, prefix, "txt", key, extend)


def write_by_batch(rows: DataFrame, out_dir: str, prefix: str, suffix: str, key: str, extend: bool = False) -> int:
    """Write one file per ``batch_id``, sorted by ``key``, as text (``txt``) or ``parquet``; returns the number of files.

    Each batch is written by one task (a batch is at most the batch size), into
    a staging folder this call creates inside ``out_dir``; the part files are
    then renamed to ``<prefix>_<batch:05d>.<suffix>`` and the staging folder
    removed.  Batch files already in ``out_dir`` are never deleted or changed.
    The call refuses to mix a new export with an earlier one, unless ``extend``
    says that ``rows`` hold further batches of it.
    """
    spark = rows.sparkSession
    fs, root = _fs(spark, out_dir)
    jvm = spark.sparkContext._jvm
    if fs.exists(root) and not extend:
        existing = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{prefix}_*.{suffix}"))
        if existing is not None and len(existing) > 0:
            raise FileExistsError(f"{out_dir} already holds {prefix}_*.{suffix} batch files")
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (rows.repartition("batch_id").sortWithinPartitions("batch_id", key)
     .write.partitionBy("batch_id").format("text" if suffix == "txt" else suffix).save(staging))
    count = 0
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch_id=")):
            continue
        batch_id = int(name.split("=", 1)[1])
        parts = [p for p in fs.listStatus(status.getPath()) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for batch {batch_id}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{prefix}_{batch_id:05d}.{suffix}")
        if fs.exists(target) or not fs.rename(parts[0].getPath(), target):
            raise RuntimeError(f"could not move batch {batch_id} into place")
        count += 1
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return count


def scan_key_files(spark: SparkSession, in_dir: str, prefix: str = "siret_batch") -> DataFrame:
    """Read batch files back as ``(siret, batch_id)``.

    Where exports replace each other (:mod:`firmlake.sources.editions`), the current one is read.
    Reads ``<prefix>_*.txt`` files (batch number from the file name) or, when
    there are none, the folder-per-batch layout ``batch_id=N/``.  Each
    non-empty line is one key, stripped of surrounding white space.
    """
    in_dir = current_edition(spark, in_dir) or in_dir
    fs, _ = _fs(spark, in_dir)
    jvm = spark.sparkContext._jvm
    flat = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{in_dir.rstrip('/')}/{prefix}_*.txt"))
    if flat is not None and len(flat) > 0:
        raw = spark.read.option("pathGlobFilter", f"{prefix}_*.txt").text(in_dir)
        batch = F.regexp_extract(F.col("_metadata.file_name"), rf"^{prefix}_([0-9]+)\.txt$", 1).cast("int")
        lines = raw.select(strip_unicode(F.col("value")).alias("siret"), batch.alias("batch_id"))
    else:
        raw = spark.read.text(in_dir)
        lines = raw.select(strip_unicode(F.col("value")).alias("siret"), F.col("batch_id").cast("int"))
    return lines.where(F.col("siret") != "")
