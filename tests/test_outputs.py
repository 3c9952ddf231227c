"""Jobs that write tables: skip-if-exists, quarantine, stored upserts and stored enrichment."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from firmlake.plans import enrichment, quality, registry
from firmlake.sources.delimited import scan_delimited, write_csv
from firmlake.sources.tables import read_table

from table_checks import rows_of_spark


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_lead_list_is_written_once(spark, small):
    out = _fresh("leads")
    assert registry.write_lead_list(spark, small, out) is True
    first = spark.read.parquet(out).count()
    assert first == registry.lead_list(spark, small).count()
    assert registry.write_lead_list(spark, small, out) is False
    assert spark.read.parquet(out).count() == first


def test_quarantine_and_valid_key_golden_records(spark, odd):
    out = _fresh("quarantine")
    golden = quality.write_quarantine(spark, odd, out)
    stored = spark.read.parquet(out)
    assert rows_of_spark(stored) == rows_of_spark(quality.quarantined_keys(spark, odd))
    bad = {r["siret"] for r in stored.collect() if r["siret"] is not None}
    kept = {r["siret"] for r in golden.select("siret").collect()}
    registration_or_cert_only = kept - {r["siret"] for r in registry.stock(spark, odd).select("siret").collect()}
    assert not (bad & registration_or_cert_only)
    assert golden.where(F.col("siret").rlike("[^0-9]") | (F.length("siret") != 14)).join(
        registry.stock(spark, odd).select("siret"), "siret", "left_anti").count() == 0


def test_stock_update_applied_to_stored_table(spark, odd):
    est = read_table(spark, odd, "establishments", with_order=True)
    first = _fresh("current-1")
    quality.apply_stock_update(spark, None, est, first)
    second = _fresh("current-2")
    again = quality.apply_stock_update(spark, first, est, second)
    assert rows_of_spark(again) == rows_of_spark(spark.read.parquet(first))
    assert rows_of_spark(again) == rows_of_spark(quality.current_establishments(spark, odd))


def test_raw_responses_are_stored_before_parsing(spark, odd):
    raw, out = _fresh("raw"), _fresh("enriched")
    stored = enrichment.write_enrichment(spark, read_table(spark, odd, "api_responses"), raw, out)
    assert spark.read.parquet(raw).count() == read_table(spark, odd, "api_responses").count()
    assert rows_of_spark(stored) == rows_of_spark(enrichment.enriched(spark, odd))


def test_golden_records_from_delimited_text_with_published_headers(spark, small):
    tables = registry.RegistryTables(spark, small)
    published = {column: header for header, column in registry.PUBLISHED_REGISTRATION_HEADERS.items()}
    files = {name: _fresh(name) for name in ("registrations", "certifications", "activity_codes", "postal_places")}
    for name, path in files.items():
        table = tables.get(name)
        write_csv(table.withColumnsRenamed(published) if name == "registrations" else table, path, sep=";")
    expected = rows_of_spark(registry.golden_records(spark, small))
    out = _fresh("golden.parquet")
    registry.write_golden_records(spark, small, out, files)
    assert rows_of_spark(spark.read.parquet(out)) == expected


def test_null_tokens_of_delimited_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "in.csv"), "w") as out:
        out.write('a;b.c\n[ND];1\n"";NA\nna;[ND] \n')
    got = scan_delimited(spark, folder, null_tokens=["[ND]", "NA", ""])
    assert [tuple(r) for r in got.collect()] == [(None, "1"), (None, None), ("na", "[ND] ")]
