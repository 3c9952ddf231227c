"""Connected components against a brute-force union-find; the activity model on held-out rows."""

from __future__ import annotations

import random

import duckdb

from firmlake.operators.activity_model import fit_activity_model, predict_activity
from firmlake.operators.graph import connected_components
from firmlake.plans import analysis

from table_checks import scale_dir


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for node, *contacts in rows:
        find(node)
        for kind, value in zip(("telephone", "email", "site_internet"), contacts):
            if value is None or value == "":
                continue
            k = (kind, value)
            if k in owner:
                a, b = find(owner[k]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = node
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_linked_firms_match_union_find(spark):
    for scale in ("sf0.01", "odd"):
        base = scale_dir(scale)
        con = duckdb.connect()
        rows = con.execute(
            "SELECT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END, telephone, email, "
            f"site_internet FROM read_parquet('{base}/certifications.parquet')").fetchall()
        want = union_find_groups(rows)
        got = {r["siret"]: (r["group_id"], r["group_size"]) for r in analysis.certified_firm_groups(spark, base).collect()}
        assert got == want


def test_components_of_a_long_chain(spark):
    # Chain 0-1-2-...-39 through shared values, plus an isolated node.
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(41)], "node string")
    links = [(f"n{i:02d}", f"v{i}") for i in range(40)] + [(f"n{i + 1:02d}", f"v{i}") for i in range(39)]
    comp = {r["node"]: r["component"] for r in
            connected_components(nodes, spark.createDataFrame(links, "node string, value string")).collect()}
    assert all(comp[f"n{i:02d}"] == "n00" for i in range(40)) and comp["n40"] == "n40"


def test_components_of_shuffled_chains_and_a_star(spark):
    # Two chains whose node ids are in random order along the chain, a star
    # around one value shared by many nodes, and nodes sharing nothing.
    rnd = random.Random(5)
    ids = [f"c{i:03d}" for i in range(90)]
    rnd.shuffle(ids)
    chains = [ids[:50], ids[50:]]
    rows = []
    for c, chain in enumerate(chains):
        for i, n in enumerate(chain):
            rows.append((n, f"c{c}-{i}" if i < len(chain) - 1 else None, f"c{c}-{i - 1}" if i else None, None))
    rows += [(f"s{i:03d}", None, None, "hub") for i in range(40)]
    rows += [(f"z{i:03d}", None, None, None) for i in range(5)]
    want = union_find_groups(rows)
    nodes = spark.createDataFrame([(r[0],) for r in rows], "node string")
    links = spark.createDataFrame([(r[0], f"{k}:{v}") for r in rows
                                   for k, v in zip(("telephone", "email", "site_internet"), r[1:]) if v],
                                  "node string, value string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, links).collect()}
    assert got == {n: c for n, (c, _) in want.items()}


def test_activity_model_held_out_accuracy(spark):
    # Made-up establishment names whose trade word determines the activity code.
    trades = {"boulangerie": "1071C", "plomberie": "4322A", "informatique": "6201Z", "taxi": "4932Z",
              "coiffure": "9602A", "pharmacie": "4773Z"}
    rnd = random.Random(11)
    words = ["du", "centre", "martin", "saint", "nord", "sud", "paris", "lyon", "des", "amis"]
    rows = []
    for i in range(1200):
        trade = rnd.choice(sorted(trades))
        name = " ".join(rnd.sample(words, 3) + [trade])
        rows.append((f"{i:014d}", trades[trade], name))
    df = spark.createDataFrame(rows, "siret string, industry_code string, text string")
    train, test = df.where("cast(siret as bigint) % 5 <> 0"), df.where("cast(siret as bigint) % 5 = 0")
    model = fit_activity_model(train)
    scored = predict_activity(model, test).collect()
    accuracy = sum(r["predicted_industry_code"] == r["industry_code"] for r in scored) / len(scored)
    assert len(scored) == test.count() and accuracy > 0.95


def test_proposed_codes_cover_rows_without_code(spark):
    base = scale_dir("sf0.01")
    out = analysis.proposed_activity_codes(spark, base)
    con = duckdb.connect()
    missing = con.execute(
        f"SELECT count(*) FROM read_parquet('{base}/establishments.parquet') "
        "WHERE activitePrincipaleEtablissement IS NULL OR regexp_replace(activitePrincipaleEtablissement, "
        "'[^0-9A-Za-z]', '', 'g') = ''").fetchall()[0][0]
    assert out.count() == missing
    assert out.where("predicted_industry_code IS NULL").count() == 0
