"""Replacing deliveries: a new edition of the golden records, and key batches for the leads it adds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import clean_siret, pad_identifier
from firmlake.operators.batching import assign_batches
from firmlake.plans import enrichment, registry
from firmlake.plans.leads import PREVIOUS_EDITION
from firmlake.plans.quality import ESTABLISHMENT_COLUMNS, STAMP, latest_by_key
from firmlake.sources.editions import current_edition, publish, read_parquet
from firmlake.sources.keyfiles import scan_key_files, write_key_batches
from firmlake.sources.tables import ORDER_COL, output_exists, read_table, table_path

GOLDEN_INPUTS = ["registrations", "certifications", "establishments", "legal_units", "activity_codes",
                 "postal_places", "postal_departments", "postal_routing"]


def establishments_as_of(est: DataFrame, since: str | None = None) -> DataFrame:
    """Every establishment's newest row, of those processed before ``since`` if given, with its file order."""
    rows = est.where(F.col(STAMP) < F.lit(since).cast("timestamp")) if since else est
    return latest_by_key(rows, "siret", [STAMP, ORDER_COL], [*ESTABLISHMENT_COLUMNS, ORDER_COL])


# ---------------------------------------------------------------- golden records

def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(column, filled, emptied, changed)``: in how many sirets each column differs between two editions.

    A siret's value is the set of its distinct non-NULL values, since the activity
    lookup can repeat a siret.  Columns are compared only for sirets that have
    any difference.
    """
    columns = new.columns
    row = F.struct(*columns)

    def rows(of: str) -> F.Column:
        return F.array_sort(F.collect_set(F.when(F.col("_edition") == of, row)))

    both = old.withColumn("_edition", F.lit("old")).unionByName(new.withColumn("_edition", F.lit("new"))) \
        .groupBy("siret").agg(rows("old").alias("old"), rows("new").alias("new")).where(F.col("old") != F.col("new"))

    def values(of: str, column: str) -> F.Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.col(of)[column])))

    counts = []
    for c in columns:
        was, now = values("old", c), values("new", c)
        counts.append(F.struct(F.lit(c).alias("column"), F.count_if((F.size(was) == 0) & (F.size(now) > 0)).alias("filled"),
                               F.count_if((F.size(was) > 0) & (F.size(now) == 0)).alias("emptied"),
                               F.count_if((F.size(was) > 0) & (F.size(now) > 0) & (was != now)).alias("changed")))
    return both.agg(F.array(*counts).alias("c")).select(F.explode("c").alias("c")).select("c.*")


def golden_edition_changes(spark: SparkSession, base_dir: str, since: str = PREVIOUS_EDITION) -> DataFrame:
    """What the golden records of today change in those of ``since``, per column.

    Only establishments processed since then can differ, so both editions are
    built from their rows; all other sirets are the same in both.
    """
    inputs = registry.RegistryTables(spark, base_dir).golden_inputs()
    est = inputs.pop("est")
    est = est.withColumn("_key", pad_identifier("siret", 14))
    touched = est.where(F.col(STAMP) >= F.lit(since).cast("timestamp")).select("_key").distinct()
    est = est.join(touched, "_key", "left_semi")
    old, new = (registry.build_golden_records(est=establishments_as_of(est, at), **inputs) for at in (since, None))
    return edition_changes(old, new)


@dataclass
class Published:
    """A published edition: its folder, size, and what it changed in the one before (None for the first)."""

    folder: str
    rows: int
    distinct_sirets: int
    changes: DataFrame | None


def publish_golden_records(spark: SparkSession, base_dir: str, root: str) -> Published:
    """Builds the golden records from the current establishments and puts them in place of the edition before.

    Nothing is built unless all inputs exist.
    """
    missing = [name for name in GOLDEN_INPUTS if not output_exists(spark, table_path(base_dir, name))]
    if missing:
        raise FileNotFoundError(f"missing in {base_dir}: {', '.join(missing)}")
    inputs = registry.RegistryTables(spark, base_dir).golden_inputs()
    golden = registry.build_golden_records(**inputs | {"est": establishments_as_of(inputs["est"])})
    before = read_parquet(spark, root) if current_edition(spark, root) else None
    publish(spark, root, lambda folder: golden.write.mode("errorifexists").parquet(folder))
    stored = read_parquet(spark, root)
    rows, sirets = stored.agg(F.count(F.lit(1)), F.count_distinct("siret")).first()
    return Published(current_edition(spark, root), rows, sirets, None if before is None else edition_changes(before, stored))


# ---------------------------------------------------------------- key batches

def extend_batches(earlier: DataFrame, leads: DataFrame, size: int = enrichment.BATCH_SIZE) -> DataFrame:
    """``(siret, batch_id, listed)``: the earlier batches as they were, and further ones for keys only ``leads`` has.

    ``earlier`` has ``siret, batch_id``.  ``listed`` tells whether a key is still
    among the leads.  The last earlier batch isn't filled up, as its lookups may be finished.
    """
    keys = leads.select(clean_siret("siret", pad=True).alias("siret")).where(F.length("siret") == 14).distinct()
    both = earlier.join(keys.withColumn("_now", F.lit(True)), "siret", "full").checkpoint()
    last = both.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    added = assign_batches(both.where("batch_id is null"), "siret", size)
    return both.where("batch_id is not null").select("siret", "batch_id", F.col("_now").isNotNull().alias("listed")) \
        .unionByName(added.select("siret", (F.col("batch_id") + last).alias("batch_id"), F.lit(True).alias("listed")))


def extended_batches(spark: SparkSession, base_dir: str, since: str = PREVIOUS_EDITION) -> DataFrame:
    """The key batches of the lead list as of ``since``, extended for the current one."""
    est, units = read_table(spark, base_dir, "establishments", with_order=True), read_table(spark, base_dir, "legal_units")
    old, new = (registry.build_leads(establishments_as_of(est, at), units) for at in (since, None))
    return extend_batches(enrichment.export_keys(old), new)


def extend_key_files(spark: SparkSession, leads: DataFrame, root: str, prefix: str = "siret_batch",
                     size: int = enrichment.BATCH_SIZE) -> int:
    """Adds key files for leads that no file in ``root`` holds; earlier files stay unchanged.  Returns the number of new ones."""
    earlier = scan_key_files(spark, root, prefix)
    last = earlier.agg(F.max("batch_id")).first()[0] or 0
    added = extend_batches(earlier, leads, size).where(F.col("batch_id") > last)
    return write_key_batches(added, current_edition(spark, root) or root, prefix, extend=True)
