"""Spark session settings the jobs are designed for, and checkpoint handling."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins at run time:
# it turns small shuffled sides into broadcasts, coalesces small partitions
# and splits skewed join partitions (a legal unit with very many
# establishments, for example).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than to the
    # core count, so a large job keeps partitions that fit executor memory.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even when the next operator groups by the join key:
    # Spark then adds a shuffle after the map-side partial aggregation instead
    # of leaving a hot key in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Search-API answers with a repeated member name are valid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lookup calls have side effects: do not run a task twice on purpose.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per SIRET for the upserts and key tracking)
    # grows with the number of keys; RocksDB keeps it off the JVM heap and
    # checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 << 20, minimum: int = 200,
                           maximum: int = 100_000) -> int:
    """A ``spark.sql.shuffle.partitions`` for a job whose largest shuffle writes ``shuffle_bytes``.

    Adaptive execution merges partitions that turn out small but only splits
    skewed join partitions, so the initial count must be large enough for the
    biggest shuffle: about one partition per ``target_bytes``, within
    ``[minimum, maximum]`` (beyond some 100,000 reducers the map-output
    bookkeeping costs more than larger partitions do).
    """
    return int(min(maximum, max(minimum, -(-shuffle_bytes // target_bytes))))


def build_session(app_name: str = "firmlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    used; on a cluster the setting is required, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
