"""Rate-limited lookups and resumable enrichment runs, with a deterministic fake lookup."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from firmlake.operators.enrich import Response, enrich_incrementally, fetch_by_key
from firmlake.plans.enrichment import enrich_responses, settled_keys


def make_fake_lookup(fail_digit: str = "7"):
    """A made-up search API: keys ending in ``fail_digit`` answer 503, ``...9`` raises once per call."""
    def fetch(key: str) -> Response:
        if key.endswith(fail_digit):
            return Response(503, '{"error": "api_error"}')
        if key.endswith("9"):
            raise ConnectionError("connection reset")
        if key.endswith("5"):
            return Response(429, '{"message": "slow down"}', retry_after="0")
        body = '{"results": [{"siren": "%s", "nom_complet": "NAME %s"}]}' % (key[:9], key)
        return Response(200, body)
    return fetch


def _keys(spark, n):
    return spark.createDataFrame([(f"{i:014d}",) for i in range(1, n + 1)], "siret string")


def test_fetch_by_key_one_row_per_key(spark):
    waits = []
    raw = fetch_by_key(_keys(spark, 30), make_fake_lookup(), rate=1e9, partitions=3,
                       max_rate_limited_attempts=3, sleep=waits.append)
    rows = {r["key"]: r for r in raw.collect()}
    assert len(rows) == 30
    assert rows["00000000000001"]["http_status"] == 200
    assert rows["00000000000007"]["http_status"] == 503
    assert rows["00000000000009"]["http_status"] == 0
    assert rows["00000000000009"]["error"].startswith("ConnectionError")
    assert rows["00000000000005"]["http_status"] == 429 and rows["00000000000005"]["attempts"] == 3


def test_interrupted_run_then_resume_equals_one_run(spark):
    keys = _keys(spark, 45)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fetch = make_fake_lookup()
    one_log = os.path.join(base, "single")
    enrich_incrementally(keys, one_log, fetch, run_id=1, chunk_size=10, rate=1e9, partitions=2,
                         max_rate_limited_attempts=1, sleep=lambda s: None)
    split_log = os.path.join(base, "split")
    first = enrich_incrementally(keys, split_log, fetch, run_id=1, chunk_size=10, max_keys=20, rate=1e9,
                                 partitions=2, max_rate_limited_attempts=1, sleep=lambda s: None)
    assert first == 20
    unsettled_after_first = 20 - settled_keys(spark.read.parquet(split_log)).count()
    second = enrich_incrementally(keys, split_log, fetch, run_id=2, chunk_size=10, rate=1e9, partitions=2,
                                  max_rate_limited_attempts=1, sleep=lambda s: None)
    # The 25 fresh keys plus the first run's unsettled keys, retried after them.
    assert second == 25 + unsettled_after_first
    second_run = spark.read.parquet(split_log).where("run_id = 2").orderBy("response_id").collect()
    fresh = [r["key"] for r in second_run][:25]
    assert fresh == [f"{i:014d}" for i in range(21, 46)]
    single = spark.read.parquet(one_log)
    split = spark.read.parquet(split_log)
    assert sorted(r[0] for r in settled_keys(single).collect()) == sorted(r[0] for r in settled_keys(split).collect())
    # A settled key is never fetched again.
    from firmlake.plans.enrichment import label_responses
    assert label_responses(split).where("settled").groupBy("key").count().where("count > 1").count() == 0
    a = {r["queried_siret"]: (r["api_status"], r["nom_complet"]) for r in enrich_responses(single).collect()}
    b = {r["queried_siret"]: (r["api_status"], r["nom_complet"]) for r in enrich_responses(split).collect()}
    assert a == b
    # A third run retries only the unsettled keys, fresh keys first.
    third = enrich_incrementally(keys, split_log, fetch, run_id=3, chunk_size=10, rate=1e9, partitions=2,
                                 max_rate_limited_attempts=1, sleep=lambda s: None)
    unsettled = keys.join(settled_keys(split).withColumnRenamed("key", "siret"), "siret", "left_anti").count()
    assert third == unsettled
    assert spark.read.parquet(split_log).where(F.col("run_id") == 3).count() == third


def test_arriving_key_files_are_enriched_once(spark):
    from firmlake.streaming.jobs import enrich_arriving_keys, fresh_dirs

    keys_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_dir, ckpt = fresh_dirs(spark, "test-arriving")
    fetch = make_fake_lookup(fail_digit="x")

    def drop_file(n, keys):
        with open(os.path.join(keys_dir, f"siret_batch_{n:05d}.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(f"{k}\n" for k in keys))

    drop_file(1, [f"{i:014d}" for i in range(1, 11)])
    drop_file(2, [f"{i:014d}" for i in range(11, 21)])
    options = dict(chunk_size=4, rate=1e9, partitions=2, max_rate_limited_attempts=1, sleep=lambda s: None)
    enrich_arriving_keys(spark, keys_dir, log_dir, ckpt, fetch, run_id=1, **options)
    drop_file(3, [f"{i:014d}" for i in range(15, 31)])
    enrich_arriving_keys(spark, keys_dir, log_dir, ckpt, fetch, run_id=2, **options)
    log = spark.read.parquet(log_dir)
    assert log.select("key").distinct().count() == 30
    assert log.select("response_id").distinct().count() == log.count()
    settled = label_responses_settled(log)
    assert settled.groupBy("key").count().where("count > 1").count() == 0


def label_responses_settled(log):
    from firmlake.plans.enrichment import label_responses
    return label_responses(log).where("settled")


def test_nested_values_become_json_text(spark):
    from firmlake.functions.responses import nested_to_json
    df = spark.createDataFrame([(1, {"a": 1}, [1, 2], ("x", None))],
                               "id int, m map<string,int>, l array<int>, s struct<p:string,q:string>")
    row = nested_to_json(df).first()
    assert row["id"] == 1 and row["m"] == '{"a":1}' and row["l"] == "[1,2]" and row["s"] == '{"p":"x","q":null}'
