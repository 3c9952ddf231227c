"""Lead jobs against reference SQL; similar names and nearest points against comparing all with all."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
import unicodedata

import pytest

from firmlake.operators.nearest import nearest_points
from firmlake.plans import enrichment, registry
from firmlake.plans import sql as reference_sql
from firmlake.streaming import jobs

from table_checks import assert_same_rows, duck_for

ORACLE_JOBS = {
    "stream_current_leads": jobs.current_leads,
}


@pytest.mark.parametrize("name", sorted(ORACLE_JOBS))
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_lead_job_matches_sql(spark, request, scale, name):
    base = request.getfixturevalue(scale)
    assert_same_rows(ORACLE_JOBS[name](spark, base), duck_for(base), reference_sql.load(name))


def test_batch_results(spark, odd):
    plain = ["batch_id", "queried_siret", "api_status", "siren", "nom_complet", "nombre_etablissements"]
    assert_same_rows(enrichment.results_by_batch(spark, odd).select(*plain), duck_for(odd),
                     f"SELECT {', '.join(plain)} FROM ({reference_sql.load('batch_results')})")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert enrichment.write_batch_results(spark, odd, out) == 1
    stored = spark.read.parquet(os.path.join(out, "siret_batch_00001.parquet"))
    assert stored.columns == enrichment.ENRICHED_COLUMNS
    assert stored.count() == enrichment.results_by_batch(spark, odd).count()


def compared(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", (name or "").upper()) if not unicodedata.category(c).startswith("M"))
    return " ".join(w for w in re.split("[^A-Z0-9]+", plain) if w and w not in ("SA", "SAS", "SASU", "SARL", "EURL", "SCI"))


def grouped(rows):
    """``{siret: (group, size)}`` by comparing all rows with all."""
    parent = {s: s for s, _, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    known = [(s, p, {n[i:i + 3] for i in range(max(1, len(n) - 2))}) for s, name, p in rows
             if (n := compared(name)) and p not in (None, "00000", "000ND")]
    for i, (a, place, own) in enumerate(known):
        for b, other_place, other in known[:i]:
            if place == other_place and a[:9] != b[:9] and 100 * len(own & other) >= 80 * len(own | other):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    sizes = {}
    for s in parent:
        sizes[root(s)] = sizes.get(root(s), 0) + 1
    return {s: (root(s), sizes[root(s)]) for s in parent}


def test_nearest_points_equal_brute_force(spark):
    rng = random.Random(4)
    town = [(round(rng.gauss(0, 3), 0), round(rng.gauss(0, 3), 0)) for _ in range(300)]
    points = [(f"p{k:04d}", *at) for k, at in enumerate(town + [(9e5, 4e5), (-7e5, 1.5), (float("nan"), 1.0), (None, 0.0), (0.0, float("inf"))])]
    queries = [(f"q{k}", rng.choice([rng.gauss(0, 4), rng.uniform(-1e6, 1e6)]), rng.choice([0.5, rng.uniform(-1e6, 1e6)])) for k in range(300)]
    queries += [("none", None, 1.0), ("nan", float("nan"), 1.0), ("tie", 0.5, 0.5), ("far", 1e12, -1e12)]
    frame = lambda rows: spark.createDataFrame(rows, "siret string, x double, y double")
    usable = lambda r: r[1] is not None and r[2] is not None and math.isfinite(r[1]) and math.isfinite(r[2])
    want = {q: min((math.sqrt((x - px) * (x - px) + (y - py) * (y - py)), p) for p, px, py in filter(usable, points))
            for q, x, y in filter(usable, queries)}
    got = nearest_points(frame(queries), frame(points), "siret").collect()
    assert {r.siret: (r.distance, r.nearest) for r in got} == want
    assert {tuple(r)[1:] for r in nearest_points(frame(queries), frame(points[-3:]), "siret").collect()} == {(None, None)}
