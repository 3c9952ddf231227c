"""Tables stored as one file and as a folder of files give the same results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from table_checks import REGISTRY_TABLES, rows_of_spark

from firmlake.plans import quality, registry
from firmlake.streaming import jobs


@pytest.fixture(scope="module")
def folders(small, tmp_path_factory):
    """The small tables cut into three consecutive slices each, written in reverse, so file times contradict names."""
    base = tmp_path_factory.mktemp("tables")
    for name in REGISTRY_TABLES:
        table = pq.read_table(f"{small}/{name}.parquet")
        os.makedirs(f"{base}/{name}.parquet")
        step = -(-table.num_rows // 3) or 1
        for k in (2, 1, 0):
            pq.write_table(table.slice(k * step, step), f"{base}/{name}.parquet/part-{k}.parquet")
    return str(base)


@pytest.mark.parametrize("job", [
    registry.registrations, registry.certifications, registry.prospects, registry.stock, registry.postal_reference,
    registry.golden_records, quality.current_establishments, quality.closed_establishments, quality.changed_establishments,
    jobs.outcome_tally, jobs.latest_establishments, jobs.streamed_batch_progress, jobs.replayed_enrichment,
], ids=lambda f: f.__name__)
def test_same_rows_from_folders(spark, small, folders, job):
    want = rows_of_spark(job(spark, small))
    assert want and rows_of_spark(job(spark, folders)) == want


def test_stream_equals_batch(spark, folders):
    assert rows_of_spark(jobs.latest_establishments(spark, folders)) == rows_of_spark(quality.current_establishments(spark, folders))
