"""Structured Streaming forms of the incremental jobs.

Each job reads a table folder as a file stream (``maxFilesPerTrigger`` sets
the micro-batch size), keeps its running state in Spark's state store under
the query checkpoint, and writes updated rows through the committed-folder
sink of :mod:`firmlake.streaming.sink`.  A stopped query restarted with the
same checkpoint resumes after the last committed input; ``read_*`` functions
return the current result from the committed batches.

State is keyed by the output key (SIRET, or label and key), and every update
is an aggregation Spark can merge in any order, so late rows and duplicate
deliveries give the same result as reading the table at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.responses import is_settled, response_label
from firmlake.plans import enrichment, registry
from firmlake.plans.quality import ESTABLISHMENT_COLUMNS, STAMP
from firmlake.session import checkpoint_dir
from firmlake.sources.tables import file_order, is_folder, read_table, table_path
from firmlake.streaming.sink import commit_batch, compact, latest_per_key, read_batches


def stream_files(spark: SparkSession, folder: str, pattern: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, mode: str, out_dir: str, checkpoint: str, keys: list[str]) -> None:
    """Processes what has arrived, then merges the stored micro-batches to one row per ``keys``."""
    query = (df.writeStream.outputMode(mode)
             .foreachBatch(lambda batch, batch_id: commit_batch(batch, out_dir, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    compact(df.sparkSession, out_dir, keys)


def fresh_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for a new streaming job under the shared checkpoint folder."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


# ---------------------------------------------------------------- response outcome tally

TALLY_SCHEMA = "label string, key string, count bigint"


def tally_outcomes(responses: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running count of responses per (label, key), processed until the stream is drained."""
    labelled = responses.select("key", response_label("http_status", "body").alias("label"))
    _run(labelled.groupBy("label", "key").agg(F.count(F.lit(1)).alias("count")), "update", out_dir, checkpoint, ["label", "key"])


def read_outcome_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    pairs = latest_per_key(read_batches(spark, out_dir, TALLY_SCHEMA), ["label", "key"])
    return pairs.groupBy("label").agg(F.sum("count").cast("bigint").alias("responses"),
                                      F.count(F.lit(1)).alias("keys"))


# ---------------------------------------------------------------- current establishments

def _latest_rows(extract: DataFrame) -> DataFrame:
    """Per SIRET the row with the newest processing stamp; ties go by file order, as in the batch job."""
    arrival = F.struct(F.col(STAMP), file_order())
    latest = extract.groupBy("siret").agg(
        F.max_by(F.struct(*[F.col(c) for c in ESTABLISHMENT_COLUMNS if c != "siret"]), arrival).alias("_r"))
    return latest.select("siret", *[F.col("_r")[c].alias(c) for c in ESTABLISHMENT_COLUMNS if c != "siret"])


def upsert_latest_establishments(extract: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the newest row of every SIRET while extracts stream in."""
    _run(_latest_rows(extract), "update", out_dir, checkpoint, ["siret"])


def read_latest_establishments(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name in ESTABLISHMENT_COLUMNS)
    return latest_per_key(read_batches(spark, out_dir, ddl), ["siret"]).select(*ESTABLISHMENT_COLUMNS)


# ---------------------------------------------------------------- current leads

def upsert_current_leads(extract: DataFrame, units: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the lead list of the newest establishment rows while they stream in.

    Every micro-batch stores the re-extracted establishments as the leads they
    have become, or, where they no longer qualify, as rows without a lead.
    Their plain rows are stored beside the list first, since the stateful part
    of the stream must run only once.
    """
    def store(rows: DataFrame, batch_id: int) -> None:
        latest = rows.sparkSession.read.schema(rows.schema).parquet(commit_batch(rows, f"{out_dir}/establishments", batch_id))
        leads = registry.build_leads(latest, units)
        lead = leads.select("siret", F.struct(*[c for c in leads.columns if c != "siret"]).alias("lead"))
        commit_batch(latest.select("siret").join(lead, "siret", "left"), out_dir, batch_id)

    query = (_latest_rows(extract).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    compact(extract.sparkSession, out_dir, ["siret"])


def read_current_leads(spark: SparkSession, out_dir: str, lead_schema) -> DataFrame:
    """The current lead list; ``lead_schema`` is the schema of :func:`firmlake.plans.registry.build_leads`."""
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in lead_schema.fields if f.name != "siret")
    rows = latest_per_key(read_batches(spark, out_dir, f"siret string, lead struct<{fields}>"), ["siret"])
    return rows.where(F.col("lead").isNotNull()).select("siret", "lead.*")


# ---------------------------------------------------------------- batch progress

DONE_SCHEMA = "siret string, batch_id int"


def track_settled_keys(responses: DataFrame, batches: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Record each exported key once, the first time a settled response for it arrives."""
    settled = responses.select("key", response_label("http_status", "body").alias("label")) \
        .where(is_settled("label")).select(F.col("key").alias("siret"))
    done = settled.join(batches.select("siret", "batch_id"), "siret", "inner").dropDuplicates(["siret"])
    _run(done, "append", out_dir, checkpoint, ["siret"])


def read_batch_progress(spark: SparkSession, out_dir: str, batches: DataFrame) -> DataFrame:
    done = read_batches(spark, out_dir, DONE_SCHEMA).select("siret").distinct()
    return enrichment.batch_progress(batches, done)


# ---------------------------------------------------------------- replayed enrichment

CHOSEN_SCHEMA = f"key string, response_id bigint, label string, hit struct<{enrichment.HIT_SCHEMA}>"


def replay_responses(responses: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep, per key, the latest settled response (else the latest), as the log streams in."""
    _run(enrichment.choose_responses(responses), "update", out_dir, checkpoint, ["key"])


def read_replayed(spark: SparkSession, out_dir: str) -> DataFrame:
    return enrichment.enrich_chosen(latest_per_key(read_batches(spark, out_dir, CHOSEN_SCHEMA), ["key"]))


# ---------------------------------------------------------------- arriving key files

def enrich_arriving_keys(spark: SparkSession, keys_dir: str, log_dir: str, checkpoint: str, fetch,
                         run_id: int, prefix: str = "siret_batch", files_per_trigger: int = 1,
                         **run_options) -> None:
    """Enrich the keys of batch files as they arrive in ``keys_dir``, one file per micro-batch.

    Each micro-batch runs :func:`enrich_incrementally` on its keys against the
    response log, so keys already settled are skipped and a replayed batch
    after a restart fetches only what is still pending.
    """
    from firmlake.functions.normalize import strip_unicode
    from firmlake.operators.enrich import enrich_incrementally

    lines = (spark.readStream.option("pathGlobFilter", f"{prefix}_*.txt")
             .option("maxFilesPerTrigger", files_per_trigger).text(keys_dir))
    keys = lines.select(strip_unicode(F.col("value")).alias("siret")).where(F.col("siret") != "")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        enrich_incrementally(batch, log_dir, fetch, run_id, **run_options)

    query = (keys.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- from stored tables

def _stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table as a stream: the files of its folder, or its only file."""
    schema, path = read_table(spark, base_dir, name).schema, table_path(base_dir, name)
    if is_folder(spark, path):
        return stream_files(spark, path, "*.parquet", schema, max_files)
    return stream_files(spark, base_dir, f"{name}.parquet", schema, max_files)


def outcome_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = fresh_dirs(spark, "response-tally")
    tally_outcomes(_stream_table(spark, base_dir, "api_responses"), out, ckpt)
    return read_outcome_tally(spark, out)


def latest_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = fresh_dirs(spark, "current-establishments")
    upsert_latest_establishments(_stream_table(spark, base_dir, "establishments"), out, ckpt)
    return read_latest_establishments(spark, out, read_table(spark, base_dir, "establishments").schema)


def current_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = fresh_dirs(spark, "current-leads")
    units = read_table(spark, base_dir, "legal_units")
    upsert_current_leads(_stream_table(spark, base_dir, "establishments"), units, out, ckpt)
    return read_current_leads(spark, out, registry.lead_list(spark, base_dir).schema)


def streamed_batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = fresh_dirs(spark, "batch-progress")
    checkpoint_dir(spark)
    batches = enrichment.exported_keys(spark, base_dir).checkpoint(eager=True)
    track_settled_keys(_stream_table(spark, base_dir, "api_responses"), batches, out, ckpt)
    return read_batch_progress(spark, out, batches)


def replayed_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = fresh_dirs(spark, "replayed-enrichment")
    replay_responses(_stream_table(spark, base_dir, "api_responses"), out, ckpt)
    return read_replayed(spark, out)
