"""Data-quality jobs against their reference SQL, and operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from firmlake.plans import quality
from firmlake.plans import sql as reference_sql

from table_checks import assert_same_rows, duck_for

ORACLE_JOBS = {
    "orphan_establishments": quality.orphans,
    "source_overlap": quality.overlap,
    "field_provenance": quality.provenance,
    "duplicate_source_keys": quality.source_key_repetition,
    "invalid_key_quarantine": quality.quarantined_keys,
    "postal_conflicts": quality.conflicting_postal_codes,
    "duplicate_activity_codes": quality.repeated_activity_codes,
    "unmatched_activity_codes": quality.unlabelled_activity_codes,
    "leads_by_department": quality.leads_per_department,
    "leads_by_activity": quality.leads_per_activity,
    "certified_leads": quality.certified_lead_counts,
    "leads_by_chain": quality.lead_chains,
    "chain_sizes": quality.largest_chains,
    "establishment_status_mix": quality.status_mix,
    "closed_after_reextract": quality.closed_establishments,
    "establishment_changes": quality.changed_establishments,
    "merge_stock_update": quality.current_establishments,
    "registrations_by_month": quality.monthly_registrations,
    "certification_domains": quality.certification_domain_counts,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_quality_job_matches_sql(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    assert_same_rows(ORACLE_JOBS[name](spark, base), duck_for(base), reference_sql.load(name))


def test_heavy_activity_codes_bounds(spark, medium):
    got = {r[0]: r[1] for r in quality.top_activity_codes(spark, medium).collect()}
    con = duck_for(medium)
    exact = dict(con.execute(
        "SELECT activitePrincipaleEtablissement, count(*) FROM establishments "
        "WHERE activitePrincipaleEtablissement IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    for code, c in exact.items():
        if c > 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert code not in got


def _stamp(h):
    return dt.datetime(2026, 1, 1, h)


def test_merge_stock_update_keeps_newer_and_is_idempotent(spark):
    cols = quality.ESTABLISHMENT_COLUMNS
    base = {c: None for c in cols}

    def row(siret, state, hour, pos):
        r = dict(base, siret=siret, siren=siret[:9], nic=siret[9:], statutDiffusionEtablissement="O",
                 etatAdministratifEtablissement=state, dateDernierTraitementEtablissement=_stamp(hour))
        return tuple(r[c] for c in cols) + (pos,)

    schema = spark.read.parquet(f"{_tables()}/establishments.parquet").schema
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + ", _pos bigint"
    current = spark.createDataFrame([row("00000000100011", "A", 5, 0), row("00000000200012", "A", 5, 1)], ddl)
    updates = spark.createDataFrame([
        row("00000000100011", "F", 4, 0),   # older than the current row: ignored
        row("00000000200012", "F", 5, 1),   # same stamp: the later arrival wins
        row("00000000300013", "A", 1, 2),
        row("00000000300013", "F", 1, 3),   # tie inside the updates: later file row wins
    ], ddl)
    merged = quality.merge_stock_update(current.drop("_pos"), updates)
    got = {r["siret"]: r["etatAdministratifEtablissement"] for r in merged.collect()}
    assert got == {"00000000100011": "A", "00000000200012": "F", "00000000300013": "F"}
    again = quality.merge_stock_update(merged, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def _changes_by_brute_force(rows, cols):
    """Sort each SIRET's rows and compare its last two, field by field."""
    by_key = {}
    for r in rows:
        if r["siret"] is not None:
            by_key.setdefault(r["siret"], []).append(r)
    out = {}
    for siret, rs in by_key.items():
        rs.sort(key=lambda r: (r[quality.STAMP] is not None, r[quality.STAMP] or dt.datetime.min, r["_pos"]))
        if len(rs) < 2:
            continue
        prev, last = rs[-2], rs[-1]
        changed = [c for c in quality.TRACKED_FIELDS if prev[c] != last[c]]
        if changed:
            out[siret] = (prev[quality.STAMP], last[quality.STAMP], ",".join(changed), len(changed))
    return out


def test_establishment_changes_matches_brute_force(spark):
    cols = quality.ESTABLISHMENT_COLUMNS
    base = {c: None for c in cols}

    def row(siret, pos, hour, **fields):
        r = dict(base, siret=siret, statutDiffusionEtablissement="O", etatAdministratifEtablissement="A",
                 dateDernierTraitementEtablissement=None if hour is None else _stamp(hour))
        return dict(r, _pos=pos, **fields)

    rows = [
        row("00000000100011", 0, 1, libelleVoieEtablissement="RUE A"),
        row("00000000100011", 1, 3, libelleVoieEtablissement="RUE B", etatAdministratifEtablissement="F"),
        row("00000000100011", 2, 2, libelleVoieEtablissement="RUE C"),     # middle stamp, later in the file
        row("00000000200012", 3, 1, enseigne1Etablissement="X"),
        row("00000000200012", 4, 1, enseigne1Etablissement="X"),          # identical repeat: no change
        row("00000000300013", 5, None, codePostalEtablissement="75001"),  # NULL stamp sorts first
        row("00000000300013", 6, 2, codePostalEtablissement=None),
        row("00000000400014", 7, 4, enseigne1Etablissement=None),
        row("00000000400014", 8, 4, enseigne1Etablissement="Y"),          # same stamp: file order decides
        row("00000000500015", 9, 1),                                      # a single row
        row(None, 10, 1), row(None, 11, 2, enseigne1Etablissement="Z"),   # NULL keys are left out
    ]
    schema = spark.read.parquet(f"{_tables()}/establishments.parquet").schema
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields) + ", _pos bigint"
    df = spark.createDataFrame([tuple(r[c] for c in cols) + (r["_pos"],) for r in rows], ddl)
    got = {r["siret"]: (r["previous_stamp"], r["latest_stamp"], r["changed_fields"], r["changed_count"])
           for r in quality.establishment_changes(df).collect()}
    assert got == _changes_by_brute_force(rows, cols)
    assert set(got) == {"00000000100011", "00000000300013", "00000000400014"}


def _tables():
    from table_checks import scale_dir
    return scale_dir("sf0.001")


def test_registration_month_formats(spark):
    df = spark.createDataFrame([(" 2025-03-04 ",), ("04/03/2025",), ("2025-02-30",), ("2025/03/04",), (None,)],
                               "d string")
    got = [r[0] for r in df.select(quality.registration_month(F.col("d"))).collect()]
    assert got == ["2025-03", "2025-03", None, None, None]


def test_chain_shares_are_of_the_whole_lead_list(spark, odd):
    from firmlake.plans import registry
    total = registry.lead_list(spark, odd).count()
    for r in quality.lead_chains(spark, odd).collect():
        assert abs(r["leads"] / r["share_of_leads"] - total) < 1e-6 * total
