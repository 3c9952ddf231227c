"""Registry jobs against their reference SQL and hand-built cases."""

from __future__ import annotations

import pytest

from firmlake.plans import registry
from firmlake.plans import sql as reference_sql

from table_checks import assert_same_rows, duck_for


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_lead_list_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same_rows(registry.lead_list(spark, base), duck_for(base), reference_sql.load("build_leads"))


ORACLE_JOBS = {
    "label_leads": registry.labelled_leads,
    "prepare_activity_codes": registry.activity_codes,
    "prepare_registrations": registry.registrations,
    "prepare_certifications": registry.certifications,
    "prepare_prospects": registry.prospects,
    "prepare_stock": registry.stock,
    "build_postal_reference": registry.postal_reference,
    "key_universe": registry.establishment_keys,
    "build_golden_records": registry.golden_records,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_registry_job_matches_sql(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    assert_same_rows(ORACLE_JOBS[name](spark, base), duck_for(base), reference_sql.load(name))


def test_golden_records_from_valid_keys_equal_prefiltered_sources(spark, odd):
    from firmlake.functions.normalize import compose_siret, pad_identifier, siret_problem
    from firmlake.plans import quality

    assert quality.quarantined_keys(spark, odd).count() > 0
    inputs = registry.RegistryTables(spark, odd).golden_inputs()
    reg_key = compose_siret(pad_identifier("siren", 9), pad_identifier("nic", 5))
    reg_ok = inputs["reg"].where(siret_problem(reg_key).isNull())
    cert_ok = inputs["cert"].where(siret_problem(pad_identifier("siret", 14)).isNull())
    want = registry.build_golden_records(**dict(inputs, reg=reg_ok, cert=cert_ok))
    got = registry.golden_records_with_valid_keys(spark, odd)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    everything = registry.golden_records(spark, odd)
    assert got.count() < everything.count()
