"""Physical plan checks: pushdown, pruning, broadcasts, no single-task windows, Python only in lookups."""

from __future__ import annotations

from firmlake.operators.batching import assign_batches
from firmlake.operators.nearest import nearest_points
from firmlake.plans import enrichment, quality, registry


def plan_text(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_lead_filters_reach_the_scans(spark, small):
    plan = plan_text(registry.lead_list(spark, small))
    assert "PushedFilters: [IsNotNull(statutDiffusionEtablissement), IsNotNull(etatAdministratifEtablissement), " \
           "EqualTo(statutDiffusionEtablissement,O), EqualTo(etatAdministratifEtablissement,A)" in plan
    assert "EqualTo(statutDiffusionUniteLegale,O)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_text(quality.status_mix(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema == ("struct<siret:string,statutDiffusionEtablissement:string,"
                           "etatAdministratifEtablissement:string>")


def test_lookups_are_broadcast(spark, small):
    plan = plan_text(registry.golden_records(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "BuildRight" in plan


def test_golden_sources_are_each_scanned_once(spark, small):
    plan = plan_text(registry.golden_records(spark, small))
    for table in ("registrations", "certifications", "establishments", "legal_units"):
        assert plan.count(f"/{table}.parquet") == 1, table


def test_batch_numbers_use_no_unpartitioned_window_over_keys(spark, small):
    batches = assign_batches(registry.lead_list(spark, small).select("siret"), "siret", 10)
    plan = plan_text(batches)
    # The only window runs over the per-partition counts table, never over the keys.
    assert "SinglePartition" not in plan.split("Window")[0]
    assert "RangePartitioning" in plan or "Scan ExistingRDD" in plan or "LogicalRDD" in plan


def test_no_python_in_the_relational_jobs(spark, small):
    for df in (registry.golden_records(spark, small), enrichment.enriched(spark, small),
               enrichment.labelled_responses(spark, small), quality.current_establishments(spark, small)):
        plan = plan_text(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_latest_row_per_key_is_an_aggregation_not_a_window(spark, small):
    plan = plan_text(quality.current_establishments(spark, small))
    assert "Window" not in plan and "Aggregate" in plan


def test_nearest_points_gather_no_cells_per_query(spark):
    points = spark.createDataFrame([(f"p{k:03d}", float(k % 20), float(k // 20)) for k in range(400)], "siret string, x double, y double")
    # Every point is asked for three times, by rows that are all alike.
    queries = points.selectExpr("siret", "x + 0.25 as x", "y", "explode(array(1, 2, 3)) as copy").drop("copy")
    got = nearest_points(queries, points, "siret")
    plan = plan_text(got)
    assert "collect_list" not in plan
    assert sorted(map(tuple, got.collect())) == sorted((f"p{k:03d}", f"p{k:03d}", 0.25) for k in range(400) for _ in range(3))
