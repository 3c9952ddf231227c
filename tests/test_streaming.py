"""Streaming jobs equal their batch forms, across micro-batch sizes, late rows and restarts."""

from __future__ import annotations

import os
import random
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from firmlake.plans import enrichment, quality, registry
from firmlake.plans import sql as reference_sql
from firmlake.streaming import jobs
from firmlake.streaming.sink import committed_batches, compact

from table_checks import assert_same_rows, duck_for, rows_of_spark

ORACLE_JOBS = {
    "stream_response_labels": jobs.outcome_tally,
    "stream_latest_establishments": jobs.latest_establishments,
    "stream_batch_progress": jobs.streamed_batch_progress,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
def test_streaming_job_matches_sql(spark, medium, name):
    assert_same_rows(ORACLE_JOBS[name](spark, medium), duck_for(medium), reference_sql.load(name))


def test_replayed_enrichment_equals_batch(spark, odd):
    assert rows_of_spark(jobs.replayed_enrichment(spark, odd)) == rows_of_spark(enrichment.enriched(spark, odd))


def _split_table(src: str, parts: int, seed: int, order_slices: bool = False) -> tuple[str, list[str]]:
    """Write the table as ``parts`` files of consecutive rows; returns (staging folder, file names)."""
    table = pq.read_table(src)
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bounds = sorted(random.Random(seed).sample(range(1, table.num_rows), parts - 1))
    names = []
    for i, (lo, hi) in enumerate(zip([0] + bounds, bounds + [table.num_rows])):
        name = f"part-{i:05d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), os.path.join(staging, name))
        names.append(name)
    return staging, names


def _release(staging: str, names: list[str], folder: str):
    for n in names:
        os.link(os.path.join(staging, n), os.path.join(folder, n))
        t = time.time()
        os.utime(os.path.join(folder, n), (t, t))
        time.sleep(0.01)


def test_latest_establishments_with_restarts(spark, odd):
    staging, names = _split_table(os.path.join(odd, "establishments.parquet"), 5, seed=3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = jobs.fresh_dirs(spark, "test-current")
    schema = spark.read.parquet(os.path.join(odd, "establishments.parquet")).schema
    _release(staging, names[:2], folder)
    jobs.upsert_latest_establishments(jobs.stream_files(spark, folder, "*.parquet", schema, 1), out, ckpt)
    _release(staging, names[2:], folder)
    jobs.upsert_latest_establishments(jobs.stream_files(spark, folder, "*.parquet", schema, 2), out, ckpt)
    got = jobs.read_latest_establishments(spark, out, schema)
    want = quality.current_establishments(spark, odd)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_current_leads_with_restarts(spark, odd):
    staging, names = _split_table(os.path.join(odd, "establishments.parquet"), 4, seed=8)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = jobs.fresh_dirs(spark, "test-leads")
    schema = spark.read.parquet(os.path.join(odd, "establishments.parquet")).schema
    units = spark.read.parquet(os.path.join(odd, "legal_units.parquet"))
    for chunk in (names[:2], names[2:]):
        _release(staging, chunk, folder)
        jobs.upsert_current_leads(jobs.stream_files(spark, folder, "*.parquet", schema, 1), units, out, ckpt)
    want = registry.build_leads(quality.current_establishments(spark, odd), units)
    assert rows_of_spark(jobs.read_current_leads(spark, out, want.schema)) == rows_of_spark(want)


def test_response_streams_with_late_rows_and_restarts(spark, odd):
    # Slices written out of order: rows of earlier runs arrive after later ones.
    staging, names = _split_table(os.path.join(odd, "api_responses.parquet"), 6, seed=5)
    random.Random(7).shuffle(names)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.read.parquet(os.path.join(odd, "api_responses.parquet")).schema
    tally = jobs.fresh_dirs(spark, "test-tally")
    replay = jobs.fresh_dirs(spark, "test-replay")
    progress = jobs.fresh_dirs(spark, "test-progress")
    batches = enrichment.exported_keys(spark, odd).checkpoint(eager=True)
    for chunk, per_trigger in ((names[:3], 1), (names[3:], 2)):
        _release(staging, chunk, folder)
        jobs.tally_outcomes(jobs.stream_files(spark, folder, "*.parquet", schema, per_trigger), *tally)
        jobs.replay_responses(jobs.stream_files(spark, folder, "*.parquet", schema, per_trigger), *replay)
        jobs.track_settled_keys(jobs.stream_files(spark, folder, "*.parquet", schema, per_trigger), batches,
                                *progress)
    con = duck_for(odd)
    assert_same_rows(jobs.read_outcome_tally(spark, tally[0]), con, reference_sql.load("stream_response_labels"))
    for _ in range(2):
        assert rows_of_spark(jobs.read_replayed(spark, replay[0])) == rows_of_spark(enrichment.enriched(spark, odd))
        compact(spark, replay[0], ["key"])
    assert len(committed_batches(spark, replay[0])) == 1
    assert_same_rows(jobs.read_batch_progress(spark, progress[0], batches), con,
                     reference_sql.load("batch_progress"))
