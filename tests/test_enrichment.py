"""Enrichment bookkeeping against reference SQL, plus batching and key-file round trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from firmlake.functions.responses import response_label
from firmlake.operators.batching import assign_batches
from firmlake.plans import enrichment
from firmlake.plans import sql as reference_sql
from firmlake.sources.keyfiles import scan_key_files, write_key_batches

from table_checks import duck_for, rows_of_duck, rows_of_spark

ORACLE_JOBS = {
    "export_key_batches": enrichment.exported_keys,
    "sample_keys": enrichment.probe_sample,
    "response_labels": enrichment.labelled_responses,
    "pending_keys": enrichment.keys_pending,
    "batch_progress": enrichment.progress_by_batch,
    "enrichment_throughput": enrichment.throughput_by_run,
    "hit_mismatch": enrichment.mismatched_hits,
    "enrichment_name_agreement": enrichment.agreement_with_golden,
}


def _json_cells(counter, positions):
    out = []
    for row, n in counter.items():
        cells = list(row)
        for p in positions:
            if cells[p] is not None:
                cells[p] = json.dumps(json.loads(cells[p]), sort_keys=True)
        out.extend([tuple(cells)] * n)
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_enriched_rows_match_sql_as_parsed_json(spark, request, scale):
    base = request.getfixturevalue(scale)
    df = enrichment.enriched(spark, base)
    assert df.columns == enrichment.ENRICHED_COLUMNS
    nested = [df.columns.index(c) for c in ("siege", "dirigeants", "matching_etablissements", "finances")]
    got = _json_cells(rows_of_spark(df), nested)
    want = _json_cells(rows_of_duck(duck_for(base), reference_sql.load("enrich_responses")), nested)
    assert got == want


def test_response_label_rules(spark):
    # Response bodies made up for the test.
    rows = [
        (0, None), (429, "{}"), (404, '{"error": "not_found"}'), (503, "<html></html>"), (400, "{}"),
        (200, None), (200, '{"results": ['), (200, '{"results": [{"siren": "1"}]}'),
        (200, '{"results": []}'), (200, '{"error": "Parametre q invalide"}'), (200, '{"error": null}'),
        (200, "[]"), (200, "null"), (200, '"text"'), (200, ' {"results": [1]} '),
    ]
    df = spark.createDataFrame(rows, "http_status int, body string")
    got = [r[0] for r in df.select(response_label("http_status", "body")).collect()]
    assert got == ["network_error", "rate_limited", "not_found", "network_error", "api_error",
                   "network_error", "network_error", "success", "no_data", "Parametre q invalide",
                   "no_data", "unknown", "unknown", "unknown", "success"]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_batches_ignore_partitioning(spark, parts):
    keys = spark.createDataFrame([(f"{i:05d}",) for i in [4, 1, 3, 1, 2, 9, 7]], "k string").repartition(parts)
    got = sorted((r["k"], r["batch_id"]) for r in assign_batches(keys, "k", 2, num_partitions=parts).collect())
    assert got == [("00001", 1), ("00002", 1), ("00003", 2), ("00004", 2), ("00007", 3), ("00009", 3)]
    empty = spark.createDataFrame([], "k string")
    assert assign_batches(empty, "k", 2).count() == 0


def test_key_batch_files_round_trip(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "batches")
    batches = enrichment.export_keys(enrichment.registry.lead_list(spark, small), size=100)
    n_files = write_key_batches(batches, out, "siret_batch")
    n_batches = batches.select("batch_id").distinct().count()
    assert n_files == n_batches == len([f for f in os.listdir(out) if f.endswith(".txt")])
    first = open(os.path.join(out, "siret_batch_00001.txt"), encoding="utf-8").read()
    assert first.endswith("\n") and first.splitlines() == sorted(first.splitlines())
    back = scan_key_files(spark, out, "siret_batch")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, batches.collect()))
    with pytest.raises(FileExistsError):
        write_key_batches(batches, out, "siret_batch")


def test_hits_as_columns(spark):
    # Made-up answers: members that one hit lacks, nested values, and a member named like the key column.
    bodies = ['{"results": [{"a": "x", "n": {"b": [1, 2]}}, {"z": 1}]}', '{"results": [{"a": 5, "queried": null}]}', '{"results": []}']
    log = spark.createDataFrame([(k, f"k{k}", 1, 200, b, None) for k, b in enumerate(bodies)],
                                "response_id long, key string, run_id int, http_status int, body string, error string") \
        .withColumn("fetched_at", F.current_timestamp())
    got = enrichment.records_to_table(log)
    assert got.columns == ["queried_siret", "a", "n", "queried"]
    assert sorted(map(tuple, got.collect())) == [("k0", "x", '{"b":[1,2]}', None), ("k1", "5", None, None)]
    assert sorted(map(tuple, enrichment.records_to_table(log, ["a", "other"]).collect())) == [("k0", "x", None), ("k1", "5", None)]


def test_responses_are_parsed_once_and_bodies_stay_behind(spark, odd):
    plan = enrichment.enriched(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
