"""Profile jobs over the golden records and the lead list.

Each ``*_of_golden`` function takes the golden-record DataFrame; the
``(spark, base_dir)`` functions build it from the stored tables.
:func:`profile_report` builds the golden records once, checkpoints them to the
shared checkpoint folder and derives every profile table from that copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import null_tokens_to_null, pad_identifier
from firmlake.operators import profile as ops
from firmlake.plans import registry
from firmlake.session import checkpoint_dir
from firmlake.sources.tables import read_table

# Values of the department postal source that stand for a missing value.
POSTAL_NULL_TOKENS = ["2A001", "[ND]", "NA", ""]


def golden_key_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.key_stats(registry.golden_records(spark, base_dir), "siret")


def golden_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.null_counts(registry.golden_records(spark, base_dir))


def golden_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.null_profile(registry.golden_records(spark, base_dir), 20)


def golden_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.value_counts(registry.golden_records(spark, base_dir).select("status"), "status")


def golden_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.duplicate_keys(registry.golden_records(spark, base_dir).select("siret"), "siret", 20)


def golden_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_values(registry.golden_records(spark, base_dir).select("city"), "city", 20)


def golden_top_activity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    golden = registry.golden_records(spark, base_dir).select("industry_description")
    return ops.top_values(golden, "industry_description", 20)


def golden_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.coverage_summary(registry.golden_records(spark, base_dir))


def golden_coverage_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage with HyperLogLog++ distinct counts (about 1% standard error)."""
    return ops.coverage_summary(registry.golden_records(spark, base_dir), approximate=True)


def lead_non_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_non_null_counts(registry.lead_list(spark, base_dir))


def lead_activity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_values(registry.labelled_leads(spark, base_dir), ["industry_description"])


def scan_with_null_tokens(df: DataFrame, tokens: list[str]) -> DataFrame:
    """Every column with the given tokens read as NULL (exact, case-sensitive match)."""
    return df.select(*[null_tokens_to_null(c, tokens).alias(c) for c in df.columns])


def departments_with_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_with_null_tokens(read_table(spark, base_dir, "postal_departments"), POSTAL_NULL_TOKENS)


def top_department_postal_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = departments_with_null_tokens(spark, base_dir).select("Code_postal")
    return ops.top_values(cleaned, "Code_postal", 10)


def approx_keys_by_source(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL SIRETs per prepared source and in the golden records.

    The sources' rows are counted as they are, not collapsed first: only key
    columns are read, and no row is shuffled for the count.
    """
    t = registry.RegistryTables(spark, base_dir)
    est = t.get("establishments")
    sources = {
        "registrations": registry.conform_registrations(t.get("registrations")),
        "certifications": registry.conform_certifications(t.get("certifications")),
        "stock": registry.active_public_establishments(est).select(pad_identifier("siret", 14).alias("siret")),
        "prospects": registry.build_leads(est, t.get("legal_units")).select(pad_identifier("siret", 14).alias("siret")),
    }
    keys = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "siret") for name, df in sources.items()])
    held = {name: F.when(F.col("source") == name, F.col("siret")) for name in sources}
    held["golden"] = F.when(F.col("siret") != "", F.col("siret"))  # every non-blank key of a source has a golden record
    counts = keys.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(name) for name, c in held.items()])
    return counts.unpivot([], list(held), "source", "distinct_keys")


def profile_golden(golden: DataFrame) -> DataFrame:
    """All profile tables of the golden records in one long table.

    Columns: ``section``, ``item`` (column name, value or metric), ``value``
    (a count) and ``share`` (a percentage where one applies).
    """
    def section(name: str, df: DataFrame, item: str, value: str, share: str | None = None) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col(item).cast("string").alias("item"),
                         F.col(value).cast("bigint").alias("value"),
                         (F.col(share) if share else F.lit(None)).cast("double").alias("share"))

    stats = ops.key_stats(golden, "siret")
    shape = stats.unpivot([], ["rows", "unique_siret", "column_count"], "item", "value") \
        .select(F.lit("shape").alias("section"), "item", F.col("value").cast("bigint"),
                F.lit(None).cast("double").alias("share"))
    coverage = ops.coverage_summary(golden)
    coverage_long = coverage.unpivot([], coverage.columns, "item", "value") \
        .select(F.lit("coverage").alias("section"), "item", F.col("value").cast("bigint"),
                F.lit(None).cast("double").alias("share"))
    parts = [
        shape,
        section("null_count", ops.null_profile(golden, len(golden.columns)), "column", "null_count", "null_pct"),
        section("duplicate_siret", ops.duplicate_keys(golden, "siret", 20), "siret", "count"),
        section("top_city", ops.top_values(golden, "city", 20), "city", "count"),
        section("top_activity", ops.top_values(golden, "industry_description", 20), "industry_description", "count"),
        section("status", ops.value_counts(golden, "status"), "status", "count"),
        coverage_long,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the golden records once (checkpointed), then profile that copy."""
    checkpoint_dir(spark)
    golden = registry.golden_records(spark, base_dir).checkpoint(eager=True)
    return profile_golden(golden)
