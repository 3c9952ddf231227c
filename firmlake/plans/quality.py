"""Data-quality and analysis jobs over the raw and prepared registry tables.

All of them are aggregations that reduce on the map side before shuffling, so
a key holding a large share of the rows (a national chain's SIREN, one
activity code shared by a tenth of establishments) costs one partial row per
task rather than a skewed reduce task.  "Latest row per key" is written as
``max_by`` over a (stamp, file order) struct instead of a window, for the same
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.normalize import (normalize_industry_code, normalize_postal_code,
                                          pad_identifier, siret_problem, strip_unicode)
from firmlake.operators.consolidate import drop_blank_keys, lookup_join
from firmlake.plans import registry
from firmlake.session import checkpoint_dir
from firmlake.sources.tables import ORDER_COL, read_table

ESTABLISHMENT_COLUMNS = [
    "siret", "siren", "nic", "statutDiffusionEtablissement", "etatAdministratifEtablissement",
    "dateCreationEtablissement", "enseigne1Etablissement", "activitePrincipaleEtablissement",
    "trancheEffectifsEtablissement", "numeroVoieEtablissement", "typeVoieEtablissement",
    "libelleVoieEtablissement", "codePostalEtablissement", "libelleCommuneEtablissement",
    "coordonneeLambertAbscisseEtablissement", "coordonneeLambertOrdonneeEtablissement",
    "dateDernierTraitementEtablissement",
]
STAMP = "dateDernierTraitementEtablissement"

# Source behind each survivorship input, by column prefix.
_SOURCE_OF_PREFIX = [("rge_", "certification"), ("stock_", "stock"), ("pros_", "prospect")]


def _source_of(column: str) -> str:
    if column == "siret[:9]":
        return "key"
    for prefix, name in _SOURCE_OF_PREFIX:
        if column.startswith(prefix):
            return name
    return "registration"


# ---------------------------------------------------------------- keys and sources

def orphan_establishments(est: DataFrame, units: DataFrame) -> DataFrame:
    """Parent SIRENs of establishments that match no legal unit (exact text)."""
    per_siren = est.groupBy("siren").agg(F.count(F.lit(1)).alias("establishment_rows"),
                                         F.count_distinct("siret").alias("distinct_sirets"))
    known = units.select("siren").where(F.col("siren").isNotNull())
    return per_siren.join(known, "siren", "left_anti")


def source_overlap(reg: DataFrame, cert: DataFrame, est: DataFrame, units: DataFrame) -> DataFrame:
    """Keys of the key universe per combination of the four sources holding them.

    Source keys are the conformed keys before collapsing (collapsing keeps the
    key set): stock keys are active, publishable establishments, prospect keys
    the subset whose SIREN text has an active, publishable legal unit.
    """
    reg_keys = registry.conform_registrations(reg).select("siret", F.lit(1).alias("bit"))
    cert_keys = registry.conform_certifications(cert).select("siret", F.lit(2).alias("bit"))
    e = registry.active_public_establishments(est)
    stock_keys = e.select(pad_identifier("siret", 14).alias("siret"), F.lit(4).alias("bit"))
    u = registry.active_public_units(units).select("siren")
    pros_keys = e.join(u, "siren", "left_semi").select(pad_identifier("siret", 14).alias("siret"),
                                                        F.lit(8).alias("bit"))
    stacked = drop_blank_keys(reg_keys.unionByName(cert_keys).unionByName(stock_keys).unionByName(pros_keys),
                              "siret")
    flags = stacked.groupBy("siret").agg(F.bit_or("bit").alias("bits"))
    has = lambda b: (F.col("bits").bitwiseAND(F.lit(b)) > 0)
    return flags.groupBy(has(1).alias("in_registrations"), has(2).alias("in_certifications"),
                         has(4).alias("in_stock"), has(8).alias("in_prospects")) \
        .agg(F.count(F.lit(1)).alias("keys"))


def field_provenance(merged: DataFrame) -> DataFrame:
    """Per survived field and source, how many keys took their value from that source."""
    entries = []
    for field, inputs in registry.SURVIVORSHIP.items():
        label = None
        for c in inputs:
            if c == "siret[:9]":
                cond = F.col("siret").isNotNull()
            else:
                cond = F.col(c).isNotNull()
            label = F.when(cond, F.lit(_source_of(c))) if label is None else label.when(cond, F.lit(_source_of(c)))
        entries.append(F.struct(F.lit(field).alias("field"), label.otherwise(F.lit("none")).alias("source")))
    return merged.select(F.explode(F.array(*entries)).alias("e")) \
        .groupBy("e.field", "e.source").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_source_keys(est: DataFrame, reg: DataFrame, cert: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows, distinct keys and repeated keys of each raw source (NULL is one key)."""
    keyed = {
        "establishments": est.select(F.col("siret").alias("k")),
        "registrations": registry.conform_registrations(reg).select(
            F.col("siret").alias("k")),
        "certifications": cert.select(pad_identifier("siret", 14).alias("k")),
        "activity_codes": codes.select(normalize_industry_code("code_naf").alias("k")),
    }
    out = None
    for name, df in keyed.items():
        one = df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
        ).select(F.lit(name).alias("source"), "rows", "distinct_keys", "repeated_keys")
        out = one if out is None else out.unionByName(one)
    return out


def split_valid_keys(df: DataFrame, key: str = "siret") -> tuple[DataFrame, DataFrame]:
    """(rows with a possible key, rows set aside with a ``reason``)."""
    marked = df.withColumn("reason", siret_problem(F.col(key)))
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def invalid_key_quarantine(reg: DataFrame, cert: DataFrame) -> DataFrame:
    """Registration and certification rows whose composed or padded key cannot be valid."""
    reg_keys = registry.conform_registrations(reg).select(
        F.lit("registrations").alias("source"), "siret")
    cert_keys = cert.select(F.lit("certifications").alias("source"), pad_identifier("siret", 14).alias("siret"))
    out = []
    for df in (reg_keys, cert_keys):
        _, bad = split_valid_keys(df, "siret")
        out.append(bad.select("source", "siret", "reason"))
    return out[0].unionByName(out[1])


def write_quarantine(spark: SparkSession, base_dir: str, quarantine_path: str) -> DataFrame:
    """Write the quarantined source rows to their own table, then build golden records from valid keys only."""
    quarantined_keys(spark, base_dir).write.mode("errorifexists").parquet(quarantine_path)
    return registry.golden_records_with_valid_keys(spark, base_dir)


def postal_conflicts(places: DataFrame, departments: DataFrame, routing: DataFrame) -> DataFrame:
    """Normalized postal codes named by more than one distinct town across the sources."""
    stacked = (places.select(normalize_postal_code("code_postal").alias("postal_code"),
                             F.col("nom_de_la_commune").alias("name"), F.lit(1).alias("src"))
               .unionByName(departments.select(normalize_postal_code("Code_postal").alias("postal_code"),
                                               F.col("Nom_de_la_commune").alias("name"), F.lit(2).alias("src")))
               .unionByName(routing.select(normalize_postal_code("Code_postal").alias("postal_code"),
                                           F.col("Nom_de_la_commune").alias("name"), F.lit(3).alias("src"))))
    return (drop_blank_keys(stacked, "postal_code").groupBy("postal_code")
            .agg(F.count_distinct("name").alias("city_names"),
                 F.count_distinct("src").cast("int").alias("sources"))
            .where(F.col("city_names") >= 2))


def duplicate_activity_codes(codes: DataFrame) -> DataFrame:
    """Normalized activity codes listed more than once in the lookup."""
    return (registry.prepare_activity_codes(codes).groupBy("industry_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("industry_description").alias("descriptions"))
            .where(F.col("rows") > 1))


def unmatched_activity_codes(est: DataFrame, codes: DataFrame) -> DataFrame:
    """Normalized establishment activity codes with no label in the lookup."""
    code = normalize_industry_code("activitePrincipaleEtablissement")
    per_code = (est.select(code.alias("industry_code")).where(F.col("industry_code").isNotNull()
                                                              & (F.col("industry_code") != ""))
                .groupBy("industry_code").agg(F.count(F.lit(1)).alias("establishment_rows")))
    known = codes.select(normalize_industry_code("code_naf").alias("industry_code")).distinct()
    return lookup_join(per_code, known, "industry_code", "left_anti")


# ---------------------------------------------------------------- lead analyses

def leads_by_department(leads: DataFrame) -> DataFrame:
    """Leads per department (first two postal characters) and staff range."""
    cp = F.col("codePostalEtablissement")
    dept = F.when(F.length(cp) >= 2, F.substring(cp, 1, 2))
    return leads.groupBy(dept.alias("department"), F.col("trancheEffectifsEtablissement").alias("staff_range")) \
        .agg(F.count(F.lit(1)).alias("leads"), F.count_distinct("siret").alias("distinct_sirets"))


def leads_by_activity(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("industry_code", "industry_description").agg(F.count(F.lit(1)).alias("leads"))


def leads_by_chain(est: DataFrame, units: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` legal units with the most leads, with their share of all leads.

    A lead is a row of the lead list (publishable, active establishment joined
    to a publishable, active unit on the SIREN text), so per SIREN the lead
    count is its establishment rows times its unit rows.  Both sides are
    counted per SIREN before the join, so a national chain's establishments
    are combined map-side and never meet the unit table row by row.  The
    per-unit counts are checkpointed: one pass gives the total, the next the
    top ``k``.
    """
    checkpoint_dir(est.sparkSession)
    e = registry.active_public_establishments(est).groupBy("siren").agg(F.count(F.lit(1)).alias("_n"))
    u = registry.active_public_units(units).groupBy("siren").agg(
        F.count(F.lit(1)).alias("_m"), F.min("denominationUniteLegale").alias("denomination"))
    per_unit = e.join(u, "siren").select("siren", "denomination", (F.col("_n") * F.col("_m")).alias("leads")) \
        .checkpoint(eager=True)
    total = per_unit.agg(F.sum("leads")).first()[0] or 0
    top = per_unit.orderBy(F.desc("leads"), F.asc("siren")).limit(k)
    return top.select("siren", "denomination", F.col("leads").cast("bigint"),
                      (F.col("leads") / F.lit(max(total, 1))).alias("share_of_leads"))


def certified_leads(leads: DataFrame, cert: DataFrame) -> DataFrame:
    """Distinct leads holding a certification, per certification domain."""
    lead_keys = leads.select(pad_identifier("siret", 14).alias("siret")).distinct()
    pairs = cert.select(pad_identifier("siret", 14).alias("siret"), "domaine").distinct()
    return lead_keys.join(pairs, "siret", "inner").groupBy("domaine").agg(F.count(F.lit(1)).alias("leads"))


# ---------------------------------------------------------------- establishment analyses

def chain_sizes(est: DataFrame, units: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` legal units with the most active establishments, with their denomination.

    The top-k is taken before the unit lookup; the k-row side is broadcast and
    cuts the unit table down before their join.
    """
    top = (est.where(F.col("etatAdministratifEtablissement") == "A").groupBy("siren")
           .agg(F.count_distinct("siret").alias("active_establishments"))
           .orderBy(F.desc("active_establishments"), F.asc("siren")).limit(k))
    names = units.select("siren", F.col("denominationUniteLegale").alias("denomination"))
    wanted = names.join(F.broadcast(top.select("siren")), "siren", "left_semi")
    return top.join(wanted, "siren", "left").select("siren", "active_establishments", "denomination")


def establishment_status_mix(est: DataFrame) -> DataFrame:
    return est.groupBy("statutDiffusionEtablissement", "etatAdministratifEtablissement") \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("siret").alias("distinct_sirets"))


def closed_after_reextract(est: DataFrame) -> DataFrame:
    """SIRETs whose latest extract row is closed (``F``) while an earlier row was active."""
    order = F.struct(F.col(STAMP), F.col(ORDER_COL))
    per_key = est.groupBy("siret").agg(
        F.max_by("etatAdministratifEtablissement", order).alias("_last_state"),
        F.max_by(STAMP, order).alias("closed_at"),
        F.min(F.when(F.col("etatAdministratifEtablissement") == "A", F.col(STAMP))).alias("first_active_at"),
        F.count_if(F.col("etatAdministratifEtablissement") == "A").alias("_active_rows"),
    )
    return per_key.where((F.col("_last_state") == "F") & (F.col("_active_rows") > 0)) \
        .select("siret", "first_active_at", "closed_at")


# Fields compared between two extract rows of one establishment.
TRACKED_FIELDS = [c for c in ESTABLISHMENT_COLUMNS if c not in ("siret", STAMP)]


def establishment_changes(est: DataFrame, salts: int = 256) -> DataFrame:
    """Per SIRET, the fields that differ between its two most recent extract rows.

    Rows are ordered by processing stamp, then file order (``_pos``); a NULL
    stamp sorts first.  Fields are compared NULL-safely and listed, comma
    separated, in table order; SIRETs with one row or no change are left out.

    The two newest rows of a key are the two newest among the two newest of
    each part of the key.  Each key is cut into ``salts`` parts by a hash of
    its row order (deterministic, so a retried task sees the same parts); a
    window over (SIRET, part) keeps two rows per part, so a SIRET repeated in
    a third of all rows is ranked by up to ``salts`` tasks, and the final
    per-SIRET step holds at most ``2 * salts`` rows.
    """
    order = F.struct(F.col(STAMP), F.col(ORDER_COL))
    rows = est.where(F.col("siret").isNotNull()).select(
        "siret", order.alias("_order"), F.struct(*[F.col(c) for c in TRACKED_FIELDS + [STAMP]]).alias("_row"))
    salted = rows.withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(salts)))
    newest_two = salted.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("siret", "_part").orderBy(F.desc("_order")))) \
        .where(F.col("_rank") <= 2)
    per_key = newest_two.groupBy("siret").agg(
        F.sort_array(F.collect_list(F.struct("_order", "_row")), asc=False).alias("_newest"))
    pair = per_key.where(F.size("_newest") >= 2) \
        .select("siret", F.col("_newest")[0]["_row"].alias("_last"), F.col("_newest")[1]["_row"].alias("_prev"))
    flags = [(~F.col("_last")[c].eqNullSafe(F.col("_prev")[c]), c) for c in TRACKED_FIELDS]
    changed = pair.select(
        "siret", F.col("_prev")[STAMP].alias("previous_stamp"), F.col("_last")[STAMP].alias("latest_stamp"),
        F.concat_ws(",", *[F.when(flag, F.lit(c)) for flag, c in flags]).alias("changed_fields"),
        sum(flag.cast("int") for flag, _ in flags).alias("changed_count"))
    return changed.where(F.col("changed_count") > 0)


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (a struct of the given columns)."""
    cols = columns or [c for c in df.columns if c not in order]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]),
                                          F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def merge_stock_update(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert establishment rows by SIRET: the most recently processed version wins.

    ``updates`` carries its file order ``_pos``.  A row replaces the current one
    only when its processing stamp is newer; with equal stamps the later
    arrival wins (updates arrive after the current table, and among updates
    file order decides).  Applying the same updates again changes nothing.
    """
    upd = updates.select(*ESTABLISHMENT_COLUMNS, F.lit(1).alias("_gen"), F.col(ORDER_COL))
    if current is None:
        stacked = upd
    else:
        cur = current.select(*ESTABLISHMENT_COLUMNS, F.lit(0).alias("_gen"), F.lit(None).cast(upd.schema[ORDER_COL].dataType).alias(ORDER_COL))
        stacked = cur.unionByName(upd)
    return latest_by_key(stacked, "siret", [STAMP, "_gen", ORDER_COL], ESTABLISHMENT_COLUMNS)


def apply_stock_update(spark: SparkSession, current_path: str | None, updates: DataFrame, out_path: str) -> DataFrame:
    """Merge re-extracted rows into the stored current table and write the new version to ``out_path``.

    The current table is read, never modified in place; ``updates`` must carry
    its file order ``_pos``.
    """
    current = spark.read.parquet(current_path) if current_path else None
    merge_stock_update(current, updates).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def registration_month(date_text: F.Column) -> F.Column:
    """``YYYY-MM`` of a date written ``YYYY-MM-DD`` or ``DD/MM/YYYY``; NULL otherwise."""
    s = strip_unicode(date_text)
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
    fr = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_timestamp(s, F.lit("dd/MM/yyyy")))
    return F.date_format(F.coalesce(iso, fr), "yyyy-MM")


def registrations_by_month(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("siret").isNotNull()) \
        .groupBy(registration_month(F.col("registration_date")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("registrations"))


def certification_domains(cert: DataFrame) -> DataFrame:
    return cert.groupBy("domaine", "meta_domaine").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(pad_identifier("siret", 14)).alias("firms"))


def heavy_activity_codes(est: DataFrame, share: float = 0.01) -> DataFrame:
    """Activity codes (as stored) holding more than ``share`` of the non-NULL codes.

    One pass: the per-code counts aggregate on the map side, so each task holds
    at most one partial count per code; the small count table is checkpointed
    and its total gives the threshold.  Counts are exact, hence within any
    error bound.
    """
    checkpoint_dir(est.sparkSession)
    col = "activitePrincipaleEtablissement"
    counts = est.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")) \
        .checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > F.lit(share * total)) \
        .select(col, F.col("n").cast("double").alias("estimated_rows"))


# ---------------------------------------------------------------- from stored tables

def _t(spark: SparkSession, base_dir: str, name: str, with_order: bool = False) -> DataFrame:
    return read_table(spark, base_dir, name, with_order=with_order)


def orphans(spark, base_dir):
    return orphan_establishments(_t(spark, base_dir, "establishments"), _t(spark, base_dir, "legal_units"))


def overlap(spark, base_dir):
    return source_overlap(_t(spark, base_dir, "registrations"), _t(spark, base_dir, "certifications"),
                          _t(spark, base_dir, "establishments"), _t(spark, base_dir, "legal_units"))


def provenance(spark, base_dir):
    t = registry.RegistryTables(spark, base_dir)
    merged = registry.merge_sources(t.get("registrations", True), t.get("certifications", True),
                                    t.get("establishments", True), t.get("legal_units", True))
    return field_provenance(merged)


def source_key_repetition(spark, base_dir):
    return duplicate_source_keys(_t(spark, base_dir, "establishments"), _t(spark, base_dir, "registrations"),
                                 _t(spark, base_dir, "certifications"), _t(spark, base_dir, "activity_codes"))


def quarantined_keys(spark, base_dir):
    return invalid_key_quarantine(_t(spark, base_dir, "registrations"), _t(spark, base_dir, "certifications"))


def conflicting_postal_codes(spark, base_dir):
    return postal_conflicts(_t(spark, base_dir, "postal_places"), _t(spark, base_dir, "postal_departments"),
                            _t(spark, base_dir, "postal_routing"))


def repeated_activity_codes(spark, base_dir):
    return duplicate_activity_codes(_t(spark, base_dir, "activity_codes"))


def unlabelled_activity_codes(spark, base_dir):
    return unmatched_activity_codes(_t(spark, base_dir, "establishments"), _t(spark, base_dir, "activity_codes"))


def leads_per_department(spark, base_dir):
    return leads_by_department(registry.lead_list(spark, base_dir))


def leads_per_activity(spark, base_dir):
    return leads_by_activity(registry.labelled_leads(spark, base_dir))


def lead_chains(spark, base_dir):
    return leads_by_chain(_t(spark, base_dir, "establishments"), _t(spark, base_dir, "legal_units"))


def certified_lead_counts(spark, base_dir):
    return certified_leads(registry.lead_list(spark, base_dir), _t(spark, base_dir, "certifications"))


def largest_chains(spark, base_dir):
    return chain_sizes(_t(spark, base_dir, "establishments"), _t(spark, base_dir, "legal_units"))


def status_mix(spark, base_dir):
    return establishment_status_mix(_t(spark, base_dir, "establishments"))


def closed_establishments(spark, base_dir):
    return closed_after_reextract(_t(spark, base_dir, "establishments", True))


def changed_establishments(spark, base_dir):
    return establishment_changes(_t(spark, base_dir, "establishments", True))


def current_establishments(spark, base_dir):
    return merge_stock_update(None, _t(spark, base_dir, "establishments", True))


def monthly_registrations(spark, base_dir):
    return registrations_by_month(registry.registrations(spark, base_dir))


def certification_domain_counts(spark, base_dir):
    return certification_domains(_t(spark, base_dir, "certifications"))


def top_activity_codes(spark, base_dir):
    return heavy_activity_codes(_t(spark, base_dir, "establishments"))
