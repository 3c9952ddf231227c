"""Profile jobs against their reference SQL, and the estimating variants against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from firmlake.plans import profile, registry

ORACLE_JOBS = {
    "key_stats": profile.golden_key_stats,
    "null_counts": profile.golden_null_counts,
    "null_profile": profile.golden_null_profile,
    "status_counts": profile.golden_status_counts,
    "duplicate_keys": profile.golden_duplicate_keys,
    "top_cities": profile.golden_top_cities,
    "top_activity_labels": profile.golden_top_activity_labels,
    "coverage_summary": profile.golden_coverage,
    "distinct_non_null_counts": profile.lead_non_null_counts,
    "distinct_activity_labels": profile.lead_activity_labels,
    "scan_with_null_tokens": profile.departments_with_null_tokens,
    "top_postal_codes": profile.top_department_postal_codes,
}


def test_estimated_coverage_is_close(spark, medium):
    exact = profile.golden_coverage(spark, medium).first().asDict()
    approx = profile.golden_coverage_estimate(spark, medium).first().asDict()
    assert approx["rows"] == exact["rows"]
    assert approx["rows_with_rge_match"] == exact["rows_with_rge_match"]
    for c in ("unique_siret", "unique_industry_code", "unique_postal_code"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_profile_report_sections(spark, small):
    report = profile.profile_report(spark, small)
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"shape", "null_count", "top_city", "status", "coverage"} <= sections
    shape = {r["item"]: r["value"] for r in report.where(F.col("section") == "shape").collect()}
    assert shape["column_count"] == 68


def test_estimated_keys_by_source(spark, odd):
    exact = {"registrations": registry.registrations, "certifications": registry.certifications, "stock": registry.stock,
             "prospects": registry.prospects, "golden": registry.golden_records}
    got = {r.source: r.distinct_keys for r in profile.approx_keys_by_source(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for name, source in exact.items():
        n = source(spark, odd).select("siret").where("siret IS NOT NULL").distinct().count()
        assert abs(got[name] - n) <= 0.05 * n
