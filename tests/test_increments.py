"""Merged states and sketches, split files, the long form of search hits, and inputs with single odd values."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from firmlake.operators.consolidate import first_non_null_by_key, first_value_states, first_values, merge_first_values
from firmlake.operators.nearest import nearest_points
from firmlake.plans import enrichment, history, registry
from firmlake.sources.delimited import has_quoted_breaks, scan_delimited
from firmlake.sources.tables import ORDER_COL, read_table

from table_checks import rows_of_spark


def test_merged_first_values_equal_a_full_rebuild(spark, odd):
    rows = registry.conform_registrations(read_table(spark, odd, "registrations", with_order=True))
    fields = registry.REGISTRATION_FIELDS
    cut = rows.agg(F.expr(f"percentile_disc(0.6) within group (order by {ORDER_COL}.row)")).first()[0]
    parts = [rows.where(F.col(ORDER_COL)["row"] <= cut), rows.where(F.col(ORDER_COL)["row"] > cut)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first_value_states(parts[0], "siret", 1, columns=fields).write.parquet(f"{folder}/1")
    merged = merge_first_values([spark.read.parquet(f"{folder}/1"), first_value_states(parts[1], "siret", 2, columns=fields)], "siret")
    assert rows_of_spark(first_values(merged, "siret")) == rows_of_spark(first_non_null_by_key(rows, "siret", columns=fields))


def test_known_establishments_by_month(spark, medium):
    got = history.known_establishments_by_month(spark, medium).orderBy("month").collect()
    est = read_table(spark, medium, "establishments")
    for row in (got[0], got[len(got) // 2], got[-1]):
        true = est.where(F.date_format(history.STAMP, "yyyy-MM") <= row.month).agg(F.count(F.lit(1)), F.count_distinct("siret"), F.count_distinct("siren")).first()
        assert row.rows == true[0] and all(abs(a - b) <= 0.05 * b + 1 for a, b in zip(row[2:], true[1:]))


def test_one_large_file_is_read_by_several_tasks_in_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as out:
        out.write("n;t\n" + "".join(f'{k};"x;{k}"\n' for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = scan_delimited(spark, folder, multiline=None, with_order=True)
        assert rows.rdd.getNumPartitions() > 4
        assert [r.n for r in rows.orderBy(ORDER_COL).select("n").collect()] == [str(k) for k in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with open(os.path.join(folder, "b.csv"), "w") as out:
        out.write('n;t\n1;"two\nlines"\n')
    assert has_quoted_breaks(spark, folder)
    assert scan_delimited(spark, folder, multiline=None).where("t like '%lines'").first().t == "two\nlines"


def test_record_members_are_the_table_in_long_form(spark, odd):
    wide = enrichment.response_members(spark, odd)
    columns = wide.columns[1:]
    long = {(r.queried_siret, r.member): r.value for r in enrichment.response_record_members(spark, odd).collect()}
    assert {k: v for k, v in long.items() if v is not None} == \
        {(r.queried_siret, c): r[c] for r in wide.collect() for c in columns if r[c] is not None}


def test_one_far_point_leaves_the_others_divided(spark):
    rng = random.Random(1)
    at = [(rng.uniform(0, 1e6), rng.uniform(0, 1e6)) for _ in range(8000)]
    points = spark.createDataFrame([(f"{k:05d}", x, y) for k, (x, y) in enumerate(at)] + [("far", 1e15, -1e15)], "siret string, x double, y double")
    queries = points.where("siret <> 'far'").select("siret", (F.col("x") + 1e-4).alias("x"), "y")
    assert nearest_points(queries, points, "siret").where("siret <> nearest").count() == 0
