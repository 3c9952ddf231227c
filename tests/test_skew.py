"""Keys holding two thirds of all rows: results are unchanged and the hot key is split over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmlake.plans import registry
from firmlake.sources.tables import read_table

from table_checks import rows_of_spark


@pytest.fixture()
def no_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "100000",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _with_hot_unit(spark, base):
    est = read_table(spark, base, "establishments")
    units = read_table(spark, base, "legal_units")
    hot = units.where("statutDiffusionUniteLegale = 'O' AND etatAdministratifUniteLegale = 'A'") \
        .orderBy("siren").select("siren").first()[0]
    n = est.count() * 2
    extra = est.limit(1).crossJoin(spark.range(n).withColumnRenamed("id", "i")) \
        .withColumn("siren", F.lit(hot)) \
        .withColumn("siret", F.concat(F.lit(hot), F.lpad(F.col("i").cast("string"), 5, "0"))) \
        .withColumn("statutDiffusionEtablissement", F.lit("O")) \
        .withColumn("etatAdministratifEtablissement", F.lit("A")).drop("i")
    return est.unionByName(extra), units, hot


def test_hot_unit_join_is_split_and_exact(spark, medium, no_broadcast):
    est, units, hot = _with_hot_unit(spark, medium)
    leads = registry.build_leads(est, units)
    got = rows_of_spark(leads)
    plan = leads._jdf.queryExecution().executedPlan().toString()

    assert "SortMergeJoin" in plan and "skew=true" in plan
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        plain = rows_of_spark(registry.build_leads(est, units))
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    assert got == plain
    assert sum(n for r, n in got.items() if r[0].startswith(hot)) >= est.count() // 2


def test_one_giant_component(spark, no_broadcast):
    from firmlake.operators.graph import connected_components
    # A chain of 300 contacts, each shared by ten firms, and as many firms that share nothing.
    rows = [(f"n{k:05d}", f"v{(k + step) // 10}") for k in range(3000) for step in (0, 5)]
    ties = spark.createDataFrame(rows, "node string, value string")
    alone = spark.range(3000).select(F.format_string("z%05d", "id").alias("node"))
    got = {r.node: r.component for r in connected_components(ties.select("node").unionByName(alone), ties).collect()}
    assert got == {f"n{k:05d}": "n00000" for k in range(3000)} | {f"z{k:05d}": f"z{k:05d}" for k in range(3000)}


def test_hot_siret_changes_are_split_and_exact(spark, medium, no_broadcast):
    # One SIRET repeated in two thirds of the rows, with rising processing stamps.
    from firmlake.plans import quality
    est = read_table(spark, medium, "establishments", with_order=True)
    hot = est.where("siret IS NOT NULL").orderBy("siret").select("siret").first()[0]
    n = est.count() * 2
    extra = est.where(F.col("siret") == hot).limit(1).crossJoin(spark.range(n).withColumnRenamed("id", "i")) \
        .withColumn(quality.STAMP, F.timestamp_seconds(F.col("i") + 2_000_000_000)) \
        .withColumn("libelleVoieEtablissement", F.concat(F.lit("RUE "), (F.col("i") % 7).cast("string"))) \
        .withColumn("_pos", F.struct(F.lit("~later").alias("file"), F.col("i").alias("row"))).drop("i")
    changes = quality.establishment_changes(est.unionByName(extra))
    got = rows_of_spark(changes)
    plan = changes._jdf.queryExecution().executedPlan().toString()

    # The hot key is ranked per (SIRET, part), never by SIRET alone.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_part" in line for line in windows)
    assert got == rows_of_spark(quality.establishment_changes(est.unionByName(extra), salts=1))
    # The two newest rows are the last two added, whose street names differ.
    assert any(r[0] == hot and "libelleVoieEtablissement" in r[3] for r in got)
