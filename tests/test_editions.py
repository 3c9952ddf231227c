"""Replaced and extended deliveries, periods, and completed leads and keys."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from firmlake.plans import completion, editions, enrichment, history, quality, registry
from firmlake.plans import sql as reference_sql
from firmlake.sources.editions import current_edition, publish, read_parquet
from firmlake.sources.keyfiles import scan_key_files
from firmlake.sources.tables import read_table, write_parquet

from table_checks import assert_same_rows, duck_for, rows_of_spark

ORACLE_JOBS = {
    "publish_golden_records": editions.golden_edition_changes,
    "extend_key_batches": editions.extended_batches,
    "establishment_history": history.versions_of_establishments,
    "certification_periods": history.periods_of_certification,
    "enriched_leads": completion.leads_with_company_facts,
    "locate_leads": completion.located_leads,
    "repair_source_keys": completion.repaired_keys,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_job_matches_sql(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    assert_same_rows(ORACLE_JOBS[name](spark, base), duck_for(base), reference_sql.load(name))


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_an_export_replaces_the_one_before(spark, small):
    out = _fresh()
    assert enrichment.write_export(spark, small, out, size=20) > 1
    earlier = _files(out)
    assert enrichment.write_export(spark, small, out, size=10 ** 6) == 1
    assert rows_of_spark(scan_key_files(spark, out)) == rows_of_spark(enrichment.exported_keys(spark, small))
    current = current_edition(spark, out)

    def broken(folder):
        spark.range(3).write.parquet(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        publish(spark, out, broken)
    assert current_edition(spark, out) == current
    assert earlier.items() <= _files(out).items()


def test_a_table_can_replace_the_one_it_reads(spark):
    out = _fresh()
    for n in range(12):
        write_parquet(read_parquet(spark, out).select(F.col("id") + 1).toDF("id") if n else spark.range(1), out, if_exists="replace")
    assert read_parquet(spark, out).first()[0] == 11
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, _fresh())


def test_further_key_files_leave_earlier_ones_unchanged(spark, small):
    out, all_leads = _fresh(), registry.lead_list(spark, small)
    keys = sorted(r.siret for r in enrichment.exported_keys(spark, small).collect())
    assert len(keys) > 30
    publish(spark, out, lambda folder: enrichment.write_key_batches(enrichment.export_keys(all_leads.where(F.col("siret") >= keys[25]), 10), folder))
    before = rows_of_spark(scan_key_files(spark, out))
    files = _files(out)
    added = editions.extend_key_files(spark, all_leads, out, size=10)
    after = rows_of_spark(scan_key_files(spark, out))
    last = max(b for _, b in before)
    assert added == 3 and files.items() <= _files(out).items()
    assert sorted((s, b) for s, b in after - before) == [(s, last + 1 + i // 10) for i, s in enumerate(keys[:25])]
    assert editions.extend_key_files(spark, all_leads, out, size=10) == 0


def test_golden_records_are_published_in_place_of_the_last(spark, small):
    out = _fresh()
    first = editions.publish_golden_records(spark, small, out)
    assert first.changes is None and first.rows >= first.distinct_sirets > 0
    again = editions.publish_golden_records(spark, small, out)
    assert again.folder != first.folder and again.rows == first.rows
    assert [tuple(r)[1:] for r in again.changes.collect()] == [(0, 0, 0)] * 68
    with pytest.raises(FileNotFoundError, match="registrations"):
        editions.publish_golden_records(spark, _fresh(), out)


def test_current_versions_are_the_current_table(spark, odd):
    now = history.versions_of_establishments(spark, odd).where("valid_to is null").drop("valid_from", "valid_to")
    assert rows_of_spark(now) == rows_of_spark(quality.current_establishments(spark, odd).drop(quality.STAMP))


def test_repaired_rows_take_part_in_the_merge(spark, odd):
    repaired = {r.repaired_siret for r in completion.repaired_keys(spark, odd).collect()} - {None}
    assert repaired
    golden = completion.golden_records_with_repaired_keys(spark, odd)
    assert repaired <= {r.siret for r in golden.select("siret").collect()}
    plain = registry.golden_records_with_valid_keys(spark, odd)
    assert {r.siret for r in plain.select("siret").collect()} <= {r.siret for r in golden.select("siret").collect()}


def test_lambert_positions(spark):
    # Positions of the projection's origin and of points whose degrees are known to the metre.
    places = spark.createDataFrame([("0", "700000.0", "6600000.0"), ("1", "652469.02", "6862035.26"), ("2", "1300001", "6600000")],
                                   "siret string, pros_x_lambert_93 string, pros_y_lambert_93 string").withColumn("pros_postal_code", F.lit(None).cast("string"))
    none = spark.createDataFrame([], "postal_code string, lat_ref string, lon_ref string")
    got = {r.siret: r for r in completion.locate_leads(places, none).collect()}
    assert abs(got["0"].latitude - 46.5) < 1e-9 and abs(got["0"].longitude - 3) < 1e-9
    assert abs(got["1"].latitude - 48.8566) < 1e-4 and abs(got["1"].longitude - 2.3522) < 1e-4
    assert got["2"].located_by is None
