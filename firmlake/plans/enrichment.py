"""Enrichment bookkeeping: key export, response labels, chosen responses, progress.

The enrichment run calls a rate-limited search API once per exported key and
logs every raw response (``response_id, key, run_id, fetched_at, http_status,
body, error``).  Everything here is computed from that log, so a rerun, a
duplicate delivery or a late row never needs special handling: a key is done
when any of its responses is settled, and the enriched row of a key comes from
its latest settled response (else its latest response).  Choosing a response
is a ``max_by`` aggregation per key, which reduces on the map side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import clean_siret, collapse_spaces, digits_only, siren_of
from firmlake.functions.responses import coarse_label, is_settled, response_label
from firmlake.operators.batching import assign_batches, smallest_keys
from firmlake.plans import registry
from firmlake.sources.editions import publish
from firmlake.sources.keyfiles import write_by_batch, write_key_batches
from firmlake.sources.tables import read_table

# Keys per exported batch file.
BATCH_SIZE = 100_000
# Keys sampled to probe public endpoints.
SAMPLE_SIZE = 25

# Fields of the first search hit kept in the enriched table; nested values
# (objects and lists) are kept as compact JSON text.
HIT_SCHEMA = ("siren string, nom_complet string, nom_raison_sociale string, activite_principale string, "
              "nombre_etablissements bigint, siege string, dirigeants string, "
              "matching_etablissements string, finances string")
HIT_FIELDS = ["siren", "nom_complet", "nom_raison_sociale", "activite_principale", "nombre_etablissements",
              "siege", "dirigeants", "matching_etablissements", "finances"]
ENRICHED_COLUMNS = ["queried_siret", "api_status"] + HIT_FIELDS


# ---------------------------------------------------------------- keys

def export_keys(leads: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Clean (digits, zero-padded to 14), distinct, sorted keys numbered into batches."""
    keys = leads.select(clean_siret("siret", pad=True).alias("siret")) \
        .where(F.col("siret").isNotNull() & (F.length("siret") == 14))
    return assign_batches(keys, "siret", size)


def sample_keys(leads: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The ``n`` smallest distinct 14-digit keys (digits only, never padded)."""
    keys = leads.select(digits_only("siret").alias("siret")).where(F.length("siret") == 14)
    return smallest_keys(keys, "siret", n)


# ---------------------------------------------------------------- responses

def label_responses(responses: DataFrame) -> DataFrame:
    """Every logged response with its ``label`` and whether it ``settled`` the key."""
    labelled = responses.withColumn("label", response_label("http_status", "body"))
    return labelled.withColumn("settled", is_settled("label"))


def settled_keys(responses: DataFrame) -> DataFrame:
    """Distinct keys having at least one settled response."""
    return label_responses(responses).where("settled").select("key").distinct()


def first_hit(body: F.Column) -> F.Column:
    """The first element of the payload's ``results`` array, as JSON text."""
    return F.get_json_object(body, "$.results[0]")


def parsed_hit(body: F.Column) -> F.Column:
    """The first hit's fields of the enriched table, as a struct."""
    return F.from_json(first_hit(body), HIT_SCHEMA)


def choose_responses(responses: DataFrame, hit: Callable[[F.Column], F.Column] = parsed_hit) -> DataFrame:
    """Per key the latest settled response, else the latest one (ties: larger response_id).

    ``hit`` makes of a successful response's body what is kept of it.  That
    happens once per response and before the aggregation, so whole bodies are
    neither shuffled nor, on a stream, held as state.
    """
    labelled = label_responses(responses)
    preference = F.struct(F.col("settled").cast("int"), F.col("fetched_at"), F.col("response_id"))
    kept = F.struct("response_id", "label", F.when(F.col("label") == "success", hit(F.col("body"))).alias("hit"))
    return labelled.groupBy("key").agg(F.max_by(kept, preference).alias("c")).select("key", "c.*")


def enrich_chosen(chosen: DataFrame) -> DataFrame:
    """The enriched row of each key from its chosen response."""
    return chosen.select(F.col("key").alias("queried_siret"), F.col("label").alias("api_status"),
                         *[F.col("hit")[f].alias(f) for f in HIT_FIELDS])


def enrich_responses(responses: DataFrame) -> DataFrame:
    """One enriched row per queried SIRET: chosen response label and first-hit fields."""
    return enrich_chosen(choose_responses(responses))


def record_members(responses: DataFrame) -> DataFrame:
    """``(queried_siret, member, value)``: the members of the first search hits, one row each.

    The long form of :func:`records_to_table`, for payloads with any number of
    different member names; a JSON null has a NULL value.
    """
    members = choose_responses(responses, lambda body: F.from_json(first_hit(body), "map<string,string>"))
    return members.where(F.col("label") == "success").select(F.col("key").alias("queried_siret"), F.explode("hit").alias("member", "value"))


def records_to_table(responses: DataFrame, names: list[str] | None = None) -> DataFrame:
    """First search hits as columns: the members ``names``, NULL where absent.

    Member values are text; nested objects and lists stay JSON text.  Without
    ``names`` the columns are the union of all member names, which one
    distinct aggregation finds and brings to the driver: give them where the
    payload may hold any number of different names.
    """
    members = choose_responses(responses, lambda body: F.from_json(first_hit(body), "map<string,string>"))
    hits = members.where(F.col("label") == "success").select(F.col("key").alias("queried_siret"), F.col("hit").alias("m"))
    if names is None:
        names = sorted(r[0] for r in hits.select(F.explode(F.map_keys("m"))).distinct().collect())
    return hits.select("queried_siret", *[F.col("m").getItem(n).alias(n) for n in names])


def pending_keys(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Exported keys with no settled response yet, with their batch."""
    done = settled_keys(responses).withColumnRenamed("key", "siret")
    return batches.join(done, "siret", "left_anti")


def batch_progress(batches: DataFrame, done_keys: DataFrame) -> DataFrame:
    """Per batch: keys, settled keys and ``new`` / ``partial`` / ``finished``.

    ``done_keys`` holds distinct settled keys in a ``siret`` column.
    """
    flagged = batches.join(done_keys.select("siret", F.lit(1).alias("_done")), "siret", "left")
    per_batch = flagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("total"),
                                                F.count("_done").alias("processed"))
    state = (F.when(F.col("processed") == 0, F.lit("new"))
             .when(F.col("processed") == F.col("total"), F.lit("finished"))
             .otherwise(F.lit("partial")))
    return per_batch.select("batch_id", "total", "processed", state.alias("state"))


def batch_results(batches: DataFrame, enriched: DataFrame) -> DataFrame:
    """The enriched row of every exported key that has one, as ``success`` or ``no_data``.

    Rate-limited requests are repeated and leave no result.
    """
    results = enriched.where(F.col("api_status") != "rate_limited").withColumn("api_status", coarse_label("api_status"))
    return batches.select("batch_id", F.col("siret").alias("queried_siret")).join(results, "queried_siret") \
        .select("batch_id", *ENRICHED_COLUMNS)


def enrichment_throughput(responses: DataFrame) -> DataFrame:
    """Per run: responses, keys touched, settled rows, failures by kind, first and last call."""
    labelled = label_responses(responses)
    lab = F.col("label")
    return labelled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("key").alias("keys"),
        F.count_if(F.col("settled")).alias("settled"),
        F.count_if(lab == "rate_limited").alias("rate_limited"),
        F.count_if(lab == "network_error").alias("network_error"),
        F.count_if(lab == "api_error").alias("api_error"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def hit_mismatch(enriched: DataFrame) -> DataFrame:
    """Successful lookups whose first hit's SIREN is not the queried key's."""
    own = siren_of("queried_siret")
    return enriched.where((F.col("api_status") == "success")
                          & (F.col("siren").isNull() | (F.col("siren") != own))) \
        .select("queried_siret", F.col("siren").alias("hit_siren"))


def fold_name(c: F.Column) -> F.Column:
    """Case-folded name with white space collapsed: ``lower(upper(x))`` folds ß to ss."""
    return collapse_spaces(F.lower(F.upper(c)))


def name_agreement(enriched: DataFrame, golden: DataFrame) -> DataFrame:
    """Per successfully enriched key, whether the API name agrees with the golden name."""
    names = golden.groupBy("siret").agg(F.min("company_name").alias("golden_name"))
    hits = enriched.where(F.col("api_status") == "success") \
        .select(F.col("queried_siret").alias("siret"), F.col("nom_complet").alias("api_name"))
    j = hits.join(names, "siret", "inner")
    agree = F.coalesce(fold_name(F.col("golden_name")) == fold_name(F.col("api_name")), F.lit(False))
    return j.select("siret", "golden_name", "api_name", agree.alias("agree"))


# ---------------------------------------------------------------- from stored tables

def exported_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_keys(registry.lead_list(spark, base_dir))


def probe_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_keys(registry.lead_list(spark, base_dir))


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def labelled_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_responses(responses(spark, base_dir)).select("response_id", "key", "run_id", "label", "settled")


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_responses(responses(spark, base_dir))


def response_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_to_table(responses(spark, base_dir))


def response_record_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_members(responses(spark, base_dir))


def keys_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    return pending_keys(exported_keys(spark, base_dir), responses(spark, base_dir))


def progress_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    done = settled_keys(responses(spark, base_dir)).withColumnRenamed("key", "siret")
    return batch_progress(exported_keys(spark, base_dir), done)


def results_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_results(exported_keys(spark, base_dir), enriched(spark, base_dir))


def write_batch_results(spark: SparkSession, base_dir: str, out_dir: str, prefix: str = "siret_batch") -> int:
    """Write one Parquet table per batch, named like its key file; returns the number of tables."""
    return write_by_batch(results_by_batch(spark, base_dir), out_dir, prefix, "parquet", "queried_siret")


def throughput_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment_throughput(responses(spark, base_dir))


def mismatched_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return hit_mismatch(enriched(spark, base_dir))


def agreement_with_golden(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_agreement(enriched(spark, base_dir), registry.golden_records(spark, base_dir))


def write_export(spark: SparkSession, base_dir: str, out_dir: str, prefix: str = "siret_batch",
                 size: int = BATCH_SIZE) -> int:
    """Export the lead keys as numbered batch files in place of those exported to ``out_dir`` before; returns the file count.

    :func:`firmlake.sources.keyfiles.scan_key_files` reads the current files, and
    :func:`firmlake.sources.editions.current_edition` names their folder.
    """
    batches = export_keys(registry.lead_list(spark, base_dir), size)
    return publish(spark, out_dir, lambda folder: write_key_batches(batches, folder, prefix))


def write_enrichment(spark: SparkSession, raw_responses: DataFrame, raw_dir: str, enriched_dir: str) -> DataFrame:
    """Store the raw responses first, then parse the stored copy into the enriched table."""
    raw_responses.write.mode("errorifexists").parquet(raw_dir)
    out = enrich_responses(spark.read.parquet(raw_dir))
    out.write.mode("errorifexists").parquet(enriched_dir)
    return spark.read.parquet(enriched_dir)
