"""Registry jobs: lead list, per-source preparation and golden records.

Data flow::

    establishments + legal_units -> leads -> prospects --+
                                 +-> stock --------------+
    registrations, certifications -----------------------+-> golden records
    activity_codes, postal sources (lookups) ------------+

"First non-NULL value per key in file order" is computed with
:func:`first_non_null_by_key` over the ``_pos`` file-order column that the
readers attach, so results do not depend on partitioning.

``build_golden_records`` collapses each source with its own aggregation by
SIRET (partial aggregation first, so a heavily repeated key is reduced before
the shuffle), then joins the collapsed sources with full outer joins on
SIRET, which give the key universe directly.  Stock and prospect fields come from one join of establishments to
legal units.  The two lookups are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import (compose_siret, date_text, format_address,
                                          lead_name, legal_name, normalize_industry_code,
                                          normalize_postal_code, number_text,
                                          pad_identifier, siren_of, siret_problem, strip_first_dot)
from firmlake.operators.consolidate import (drop_blank_keys, first_non_null_by_key,
                                            key_universe, lookup_join, survive,
                                            union_ranked)
from firmlake.sources.delimited import write_csv
from firmlake.sources.tables import ORDER_COL, read_table, scan_table, write_parquet

# ---------------------------------------------------------------- schemas

LEAD_COLUMNS = [
    "siret", "company_name", "activitePrincipaleEtablissement", "trancheEffectifsEtablissement",
    "categorieEntreprise", "address", "libelleCommuneEtablissement", "codePostalEtablissement",
    "dateCreationUniteLegale", "coordonneeLambertAbscisseEtablissement",
    "coordonneeLambertOrdonneeEtablissement",
]

# English names given to lead columns by label_leads.
LEAD_RENAMES = {
    "activitePrincipaleEtablissement": "industry_code",
    "trancheEffectifsEtablissement": "staff_size_range",
    "categorieEntreprise": "company_type",
    "libelleCommuneEtablissement": "city",
    "codePostalEtablissement": "zip_code",
    "dateCreationUniteLegale": "creation_date",
    "coordonneeLambertAbscisseEtablissement": "x_lambert_93",
    "coordonneeLambertOrdonneeEtablissement": "y_lambert_93",
}

LABELLED_LEAD_COLUMNS = [
    "siret", "company_name", "industry_code", "staff_size_range", "company_type", "address", "city",
    "zip_code", "creation_date", "x_lambert_93", "y_lambert_93", "industry_description",
    "industry_group_65", "industry_sector_40",
]

REGISTRATION_FIELDS = [
    "company_name", "siren", "nic", "legal_form", "industry_code", "activity_sector", "address",
    "postal_code", "city", "department_code", "department_name", "region", "registration_date",
    "radiation_date", "status", "geolocation",
]

# Certification source column behind each rge_ field, in output order.
CERTIFICATION_FIELDS = {
    "rge_company_name": "nom_entreprise", "rge_address": "adresse", "rge_postal_code": "code_postal",
    "rge_city": "commune", "rge_latitude": "latitude", "rge_longitude": "longitude",
    "rge_phone": "telephone", "rge_email": "email", "rge_website": "site_internet",
    "rge_code_qualification": "code_qualification", "rge_name_qualification": "nom_qualification",
    "rge_url_qualification": "url_qualification", "rge_certificate_name": "nom_certificat",
    "rge_domain": "domaine", "rge_meta_domain": "meta_domaine", "rge_organism": "organisme",
    "rge_particulier": "particulier", "rge_start_date": "lien_date_debut",
    "rge_end_date": "lien_date_fin",
}

STOCK_FIELDS = [
    "stock_siren", "stock_industry_code", "stock_staff_size", "stock_postal_code", "stock_city",
    "stock_address", "stock_x_lambert_93", "stock_y_lambert_93", "stock_company_name",
    "stock_company_type", "stock_creation_date",
]

PROSPECT_FIELDS = [
    "pros_company_name", "pros_industry_code", "pros_staff_size", "pros_company_type",
    "pros_address", "pros_city", "pros_postal_code", "pros_creation_date", "pros_x_lambert_93",
    "pros_y_lambert_93",
]

MERGED_FIELDS = ["staff_size_range", "company_type", "x_lambert_93", "y_lambert_93"]
ACTIVITY_LABELS = ["industry_description", "industry_group_65", "industry_sector_40"]
POSTAL_FIELDS = ["city_ref", "department_ref", "lat_ref", "lon_ref"]

GOLDEN_COLUMNS = (["siret"] + REGISTRATION_FIELDS + list(CERTIFICATION_FIELDS) + STOCK_FIELDS
                  + PROSPECT_FIELDS + MERGED_FIELDS + ACTIVITY_LABELS + POSTAL_FIELDS)

# Survivorship: per merged field, its inputs from highest to lowest priority.
# "siret[:9]" stands for the first nine characters of the key.
SURVIVORSHIP = {
    "industry_code": ["industry_code", "stock_industry_code", "pros_industry_code"],
    "company_name": ["company_name", "rge_company_name", "stock_company_name", "pros_company_name"],
    "address": ["address", "rge_address", "stock_address", "pros_address"],
    "city": ["city", "rge_city", "stock_city", "pros_city"],
    "postal_code": ["postal_code", "stock_postal_code", "pros_postal_code"],
    "siren": ["siren", "stock_siren", "siret[:9]"],
    "registration_date": ["registration_date", "stock_creation_date", "pros_creation_date"],
    "staff_size_range": ["pros_staff_size", "stock_staff_size"],
    "company_type": ["pros_company_type", "stock_company_type"],
    "x_lambert_93": ["stock_x_lambert_93", "pros_x_lambert_93"],
    "y_lambert_93": ["stock_y_lambert_93", "pros_y_lambert_93"],
}


def survivorship_rules() -> dict[str, list]:
    """SURVIVORSHIP with the key-prefix fallback as a Column."""
    return {out: [siren_of("siret") if c == "siret[:9]" else c for c in inputs]
            for out, inputs in SURVIVORSHIP.items()}


# ---------------------------------------------------------------- filters

def filter_active_public(df: DataFrame, diffusion_col: str, state_col: str) -> DataFrame:
    """Keep publishable (``O``) and active (``A``) rows; NULL fails the test."""
    return df.where((F.col(diffusion_col) == "O") & (F.col(state_col) == "A"))


def active_public_establishments(est: DataFrame) -> DataFrame:
    return filter_active_public(est, "statutDiffusionEtablissement", "etatAdministratifEtablissement")


def active_public_units(units: DataFrame) -> DataFrame:
    return filter_active_public(units, "statutDiffusionUniteLegale", "etatAdministratifUniteLegale")


def _address(prefix: str = "") -> F.Column:
    return format_address(*[F.col(prefix + c) for c in (
        "numeroVoieEtablissement", "typeVoieEtablissement", "libelleVoieEtablissement",
        "codePostalEtablissement", "libelleCommuneEtablissement")])


# ---------------------------------------------------------------- lead list

def build_leads(est: DataFrame, units: DataFrame, keep_order: bool = False) -> DataFrame:
    """Active, publishable establishments of active, publishable legal units.

    Inner join on the SIREN text; one lead per matching establishment row (no
    deduplication).  ``company_name`` is the denomination, else the shop sign,
    else "first last"; ``address`` is the one-line address.  With
    ``keep_order`` the establishment file order ``_pos`` is kept.
    """
    u = active_public_units(units).select(
        "siren", "denominationUniteLegale", "nomUniteLegale", "prenom1UniteLegale",
        "categorieEntreprise", "dateCreationUniteLegale")
    e_cols = ["siren", "siret", "enseigne1Etablissement", "activitePrincipaleEtablissement",
              "trancheEffectifsEtablissement", "codePostalEtablissement",
              "libelleCommuneEtablissement", "numeroVoieEtablissement", "typeVoieEtablissement",
              "libelleVoieEtablissement", "coordonneeLambertAbscisseEtablissement",
              "coordonneeLambertOrdonneeEtablissement"]
    if keep_order:
        e_cols.append(ORDER_COL)
    e = active_public_establishments(est).select(*e_cols)
    j = e.join(u, "siren", "inner")
    cols = [
        F.col("siret"),
        lead_name("denominationUniteLegale", "enseigne1Etablissement", "prenom1UniteLegale",
                  "nomUniteLegale").alias("company_name"),
        F.col("activitePrincipaleEtablissement"), F.col("trancheEffectifsEtablissement"),
        F.col("categorieEntreprise"), _address().alias("address"),
        F.col("libelleCommuneEtablissement"), F.col("codePostalEtablissement"),
        F.col("dateCreationUniteLegale"), F.col("coordonneeLambertAbscisseEtablissement"),
        F.col("coordonneeLambertOrdonneeEtablissement"),
    ]
    if keep_order:
        cols.append(F.col(ORDER_COL))
    return j.select(*cols)


def prepare_activity_codes(codes: DataFrame) -> DataFrame:
    """Activity lookup with normalized codes and three labels; nothing is deduplicated."""
    return codes.select(
        normalize_industry_code("code_naf").alias("industry_code"),
        F.col("intitule_naf").cast("string").alias("industry_description"),
        F.col("intitule_naf_65").cast("string").alias("industry_group_65"),
        F.col("intitule_naf_40").cast("string").alias("industry_sector_40"),
    )


def label_leads(leads: DataFrame, codes: DataFrame) -> DataFrame:
    """English column names plus activity labels looked up by the raw lookup code.

    The lead activity code loses only its first dot; lookup codes are used as
    stored, and a code listed twice yields one row per listing.
    """
    renamed = leads.select(
        "siret", "company_name",
        strip_first_dot("activitePrincipaleEtablissement").alias("industry_code"),
        *[F.col(src).alias(dst) for src, dst in LEAD_RENAMES.items() if src != "activitePrincipaleEtablissement"],
        "address")
    renamed = renamed.select("siret", "company_name", "industry_code", "staff_size_range", "company_type",
                             "address", "city", "zip_code", "creation_date", "x_lambert_93", "y_lambert_93")
    lookup = codes.select(
        F.col("code_naf").alias("industry_code"),
        F.col("intitule_naf").alias("industry_description"),
        F.col("intitule_naf_65").alias("industry_group_65"),
        F.col("intitule_naf_40").alias("industry_sector_40"),
    ).where(F.col("industry_code").isNotNull())
    return lookup_join(renamed, lookup, "industry_code", "left").select(*LABELLED_LEAD_COLUMNS)


# ---------------------------------------------------------------- conformed sources

def _order_if_present(df: DataFrame) -> list[F.Column]:
    return [F.col(ORDER_COL)] if ORDER_COL in df.columns else []


# Headers of the registration file as it is published, and the column names used here.
PUBLISHED_REGISTRATION_HEADERS = {
    "Dénomination": "denomination", "Siren": "siren", "Nic": "nic", "Forme Juridique": "forme_juridique",
    "Code APE": "code_ape", "Secteur d'activité": "secteur_activite", "Adresse": "adresse",
    "Code postal": "code_postal", "Ville": "ville", "Num. dept.": "num_departement",
    "Département": "nom_departement", "Région": "region", "Date immatriculation": "date_immatriculation",
    "Date radiation": "date_radiation", "Statut": "statut", "Geolocalisation": "geolocalisation",
}


def conform_registrations(reg: DataFrame) -> DataFrame:
    """Registration fields under their target names, keyed by the composed SIRET.

    Takes the published headers as well as the column names of the stored table.
    """
    reg = reg.withColumnsRenamed(PUBLISHED_REGISTRATION_HEADERS)
    siren = pad_identifier("siren", 9)
    nic = pad_identifier("nic", 5)
    return reg.select(
        compose_siret(siren, nic).alias("siret"),
        F.col("denomination").cast("string").alias("company_name"),
        siren.alias("siren"), nic.alias("nic"),
        F.col("forme_juridique").cast("string").alias("legal_form"),
        normalize_industry_code("code_ape").alias("industry_code"),
        F.col("secteur_activite").cast("string").alias("activity_sector"),
        F.col("adresse").cast("string").alias("address"),
        normalize_postal_code("code_postal").alias("postal_code"),
        F.col("ville").cast("string").alias("city"),
        F.col("num_departement").cast("string").alias("department_code"),
        F.col("nom_departement").cast("string").alias("department_name"),
        F.col("region").cast("string").alias("region"),
        F.col("date_immatriculation").cast("string").alias("registration_date"),
        F.col("date_radiation").cast("string").alias("radiation_date"),
        F.col("statut").cast("string").alias("status"),
        F.col("geolocalisation").cast("string").alias("geolocation"),
        *_order_if_present(reg),
    )


def prepare_registrations(reg: DataFrame) -> DataFrame:
    """One row per composed SIRET (NULL SIRET is one group), first non-NULL per field."""
    return first_non_null_by_key(conform_registrations(reg), "siret", columns=REGISTRATION_FIELDS) \
        .select("siret", *REGISTRATION_FIELDS)


def conform_certifications(cert: DataFrame) -> DataFrame:
    cols = [pad_identifier("siret", 14).alias("siret")]
    for out, src in CERTIFICATION_FIELDS.items():
        c = normalize_postal_code(src) if out == "rge_postal_code" else F.col(src).cast("string")
        cols.append(c.alias(out))
    return cert.select(*cols, *_order_if_present(cert))


def prepare_certifications(cert: DataFrame) -> DataFrame:
    """One row of ``rge_`` fields per padded SIRET; qualifications collapse into one row."""
    fields = list(CERTIFICATION_FIELDS)
    return first_non_null_by_key(conform_certifications(cert), "siret", columns=fields) \
        .select("siret", *fields)


def prepare_prospects(leads: DataFrame) -> DataFrame:
    """One row of ``pros_`` fields per padded SIRET of the lead list.

    ``leads`` must carry the establishment file order ``_pos``
    (``build_leads(..., keep_order=True)``).
    """
    conformed = leads.select(
        pad_identifier("siret", 14).alias("siret"),
        F.col("company_name").alias("pros_company_name"),
        normalize_industry_code("activitePrincipaleEtablissement").alias("pros_industry_code"),
        F.col("trancheEffectifsEtablissement").cast("string").alias("pros_staff_size"),
        F.col("categorieEntreprise").cast("string").alias("pros_company_type"),
        F.col("address").alias("pros_address"),
        F.col("libelleCommuneEtablissement").cast("string").alias("pros_city"),
        normalize_postal_code("codePostalEtablissement").alias("pros_postal_code"),
        date_text("dateCreationUniteLegale").alias("pros_creation_date"),
        number_text("coordonneeLambertAbscisseEtablissement").alias("pros_x_lambert_93"),
        number_text("coordonneeLambertOrdonneeEtablissement").alias("pros_y_lambert_93"),
        F.col(ORDER_COL),
    )
    return first_non_null_by_key(conformed, "siret", columns=PROSPECT_FIELDS).select("siret", *PROSPECT_FIELDS)


def conform_establishment_sources(est: DataFrame, units: DataFrame, with_prospects: bool = True) -> DataFrame:
    """Stock fields (and prospect fields) of active, publishable establishments.

    One left join of establishments to legal units on the zero-padded SIREN
    serves both sources: the stock keeps every joined row, while prospect
    fields are kept only where the raw SIREN texts are equal, which is exactly
    the lead list's inner join.  The order is (establishment row, unit row).
    """
    e = active_public_establishments(est).select(
        "siret", "siren", "activitePrincipaleEtablissement", "trancheEffectifsEtablissement",
        "codePostalEtablissement", "libelleCommuneEtablissement", "numeroVoieEtablissement",
        "typeVoieEtablissement", "libelleVoieEtablissement", "enseigne1Etablissement",
        "coordonneeLambertAbscisseEtablissement", "coordonneeLambertOrdonneeEtablissement",
        F.col(ORDER_COL).alias("_epos"), pad_identifier("siren", 9).alias("_k"))
    u = active_public_units(units).select(
        F.col("siren").alias("_usiren"), "denominationUniteLegale", "nomUniteLegale",
        "prenom1UniteLegale", "categorieEntreprise", "dateCreationUniteLegale",
        F.col(ORDER_COL).alias("_upos"), pad_identifier("siren", 9).alias("_k"))
    j = e.join(u, "_k", "left")
    matched = F.col("_usiren").isNotNull()
    # Fields shared by the stock and the prospects are computed once here; the
    # second projection only references them.
    shared = j.select(
        pad_identifier("siret", 14).alias("siret"), F.col("_k"),
        normalize_industry_code("activitePrincipaleEtablissement").alias("_industry"),
        F.col("trancheEffectifsEtablissement").cast("string").alias("_staff"),
        normalize_postal_code("codePostalEtablissement").alias("_postal"),
        F.col("libelleCommuneEtablissement").cast("string").alias("_city"),
        _address().alias("_address"),
        number_text("coordonneeLambertAbscisseEtablissement").alias("_x"),
        number_text("coordonneeLambertOrdonneeEtablissement").alias("_y"),
        F.when(matched, legal_name("denominationUniteLegale", "nomUniteLegale",
                                   "prenom1UniteLegale")).alias("stock_company_name"),
        lead_name("denominationUniteLegale", "enseigne1Etablissement", "prenom1UniteLegale",
                  "nomUniteLegale").alias("_lead_name"),
        F.col("categorieEntreprise").cast("string").alias("_type"),
        date_text("dateCreationUniteLegale").alias("_created"),
        F.coalesce(F.col("siren") == F.col("_usiren"), F.lit(False)).alias("_raw_match"),
        F.struct(F.col("_epos").alias("a"), F.col("_upos").alias("b")).alias(ORDER_COL),
    )
    cols = [
        F.col("siret"), F.col("_k").alias("stock_siren"), F.col("_industry").alias("stock_industry_code"),
        F.col("_staff").alias("stock_staff_size"), F.col("_postal").alias("stock_postal_code"),
        F.col("_city").alias("stock_city"), F.col("_address").alias("stock_address"),
        F.col("_x").alias("stock_x_lambert_93"), F.col("_y").alias("stock_y_lambert_93"),
        F.col("stock_company_name"), F.col("_type").alias("stock_company_type"),
        F.col("_created").alias("stock_creation_date"),
    ]
    if with_prospects:
        keep = F.col("_raw_match")
        cols += [F.when(keep, F.col(src)).alias(dst) for src, dst in (
            ("_lead_name", "pros_company_name"), ("_industry", "pros_industry_code"),
            ("_staff", "pros_staff_size"), ("_type", "pros_company_type"), ("_address", "pros_address"),
            ("_city", "pros_city"), ("_postal", "pros_postal_code"), ("_created", "pros_creation_date"),
            ("_x", "pros_x_lambert_93"), ("_y", "pros_y_lambert_93"))]
    cols.append(F.col(ORDER_COL))
    return shared.select(*cols)


def prepare_stock(est: DataFrame, units: DataFrame) -> DataFrame:
    """One stock row per active, publishable establishment SIRET with its unit's fields."""
    conformed = conform_establishment_sources(est, units, with_prospects=False)
    return first_non_null_by_key(conformed, "siret", columns=STOCK_FIELDS).select("siret", *STOCK_FIELDS)


# ---------------------------------------------------------------- postal reference

def build_postal_reference(places: DataFrame, departments: DataFrame, routing: DataFrame) -> DataFrame:
    """One row per normalized postal code; priority places, then departments, then routing."""
    none = F.lit(None).cast("string")
    a = places.select(normalize_postal_code("code_postal").alias("postal_code"),
                      F.col("nom_de_la_commune").cast("string").alias("city_ref"),
                      none.alias("department_ref"),
                      F.col("latitude").cast("string").alias("lat_ref"),
                      F.col("longitude").cast("string").alias("lon_ref"), ORDER_COL)
    b = departments.select(normalize_postal_code("Code_postal").alias("postal_code"),
                           F.col("Nom_de_la_commune").cast("string").alias("city_ref"),
                           F.col("Departement").cast("string").alias("department_ref"),
                           none.alias("lat_ref"), none.alias("lon_ref"), ORDER_COL)
    c = routing.select(normalize_postal_code("Code_postal").alias("postal_code"),
                       F.col("Nom_de_la_commune").cast("string").alias("city_ref"),
                       none.alias("department_ref"), none.alias("lat_ref"), none.alias("lon_ref"),
                       ORDER_COL)
    stacked = drop_blank_keys(union_ranked([a, b, c]), "postal_code")
    return first_non_null_by_key(stacked, "postal_code", columns=POSTAL_FIELDS) \
        .select("postal_code", *POSTAL_FIELDS)


# ---------------------------------------------------------------- golden records

def merge_sources(reg: DataFrame, cert: DataFrame, est: DataFrame, units: DataFrame,
                  valid_keys_only: bool = False) -> DataFrame:
    """Collapsed source fields per key of the key universe, before survivorship.

    Each source is collapsed by its own aggregation on SIRET, carrying only its
    own columns, and blank keys are dropped.  Every collapsed source then has
    unique keys, so a chain of full outer joins on SIRET yields exactly the key
    universe with each source's fields, the same as left-joining the sources
    onto the universe, without scanning the sources again for it.  The chain
    starts with the two smaller sources, whose collapsed outputs are already
    co-partitioned; only their joined result is shuffled to meet the
    establishment collapse, which stays where its aggregation left it.
    With ``valid_keys_only`` registration and certification keys that cannot
    be valid SIRETs are left out (the rows are quarantined elsewhere).
    """
    reg_a = drop_blank_keys(prepare_registrations(reg), "siret")
    cert_a = drop_blank_keys(prepare_certifications(cert), "siret")
    if valid_keys_only:
        reg_a = reg_a.where(siret_problem("siret").isNull())
        cert_a = cert_a.where(siret_problem("siret").isNull())
    est_a = drop_blank_keys(first_non_null_by_key(conform_establishment_sources(est, units), "siret",
                                                  columns=STOCK_FIELDS + PROSPECT_FIELDS), "siret")
    return reg_a.join(cert_a, "siret", "full").join(est_a, "siret", "full")


def build_golden_records(reg: DataFrame, cert: DataFrame, est: DataFrame, units: DataFrame,
                         codes: DataFrame, places: DataFrame, departments: DataFrame,
                         routing: DataFrame, valid_keys_only: bool = False) -> DataFrame:
    """68 text columns per establishment key (more rows when an activity code repeats)."""
    merged = survive(merge_sources(reg, cert, est, units, valid_keys_only), survivorship_rules())
    labelled = lookup_join(merged, prepare_activity_codes(codes), "industry_code", "left")
    postal = build_postal_reference(places, departments, routing)
    located = lookup_join(labelled, postal, "postal_code", "left")
    located = located.withColumn("city", F.coalesce("city", "rge_city", "city_ref"))
    return located.select(*GOLDEN_COLUMNS)


# ---------------------------------------------------------------- from stored tables

class RegistryTables:
    """The registry inputs stored as ``<base_dir>/<name>.parquet``.

    ``files`` gives other places for some of them, by name; paths that do not end
    in ``.parquet`` are read as delimited text.
    """

    def __init__(self, spark: SparkSession, base_dir: str, files: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.files = files or {}

    def get(self, name: str, with_order: bool = False) -> DataFrame:
        if name in self.files:
            return scan_table(self.spark, self.files[name], with_order=with_order)
        return read_table(self.spark, self.base_dir, name, with_order=with_order)

    def golden_inputs(self) -> dict[str, DataFrame]:
        return dict(
            reg=self.get("registrations", True), cert=self.get("certifications", True),
            est=self.get("establishments", True), units=self.get("legal_units", True),
            codes=self.get("activity_codes"), places=self.get("postal_places", True),
            departments=self.get("postal_departments", True), routing=self.get("postal_routing", True))


def lead_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RegistryTables(spark, base_dir)
    return build_leads(t.get("establishments"), t.get("legal_units"))


def write_lead_list(spark: SparkSession, base_dir: str, out_path: str) -> bool:
    """Write the lead list as Parquet unless ``out_path`` already exists; True when written."""
    return write_parquet(lead_list(spark, base_dir), out_path, if_exists="skip")


def labelled_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RegistryTables(spark, base_dir)
    return label_leads(lead_list(spark, base_dir), t.get("activity_codes"))


def registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_registrations(RegistryTables(spark, base_dir).get("registrations", True))


def certifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_certifications(RegistryTables(spark, base_dir).get("certifications", True))


def prospects(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RegistryTables(spark, base_dir)
    return prepare_prospects(build_leads(t.get("establishments", True), t.get("legal_units"), keep_order=True))


def stock(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RegistryTables(spark, base_dir)
    return prepare_stock(t.get("establishments", True), t.get("legal_units", True))


def activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_activity_codes(RegistryTables(spark, base_dir).get("activity_codes"))


def postal_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    t = RegistryTables(spark, base_dir)
    return build_postal_reference(t.get("postal_places", True), t.get("postal_departments", True),
                                  t.get("postal_routing", True))


def establishment_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every SIRET of the four prepared sources, once (NULL and empty dropped)."""
    return key_universe([registrations(spark, base_dir), certifications(spark, base_dir),
                         stock(spark, base_dir), prospects(spark, base_dir)], "siret")


def golden_records(spark: SparkSession, base_dir: str, files: dict[str, str] | None = None) -> DataFrame:
    return build_golden_records(**RegistryTables(spark, base_dir, files).golden_inputs())


def write_golden_records(spark: SparkSession, base_dir: str, out_path: str, files: dict[str, str] | None = None) -> None:
    """Write the golden records: as Parquet if ``out_path`` ends in ``.parquet``, as CSV otherwise."""
    golden = golden_records(spark, base_dir, files)
    if out_path.rstrip("/").lower().endswith(".parquet"):
        write_parquet(golden, out_path)
    else:
        write_csv(golden, out_path)


def golden_records_with_valid_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden records from registration and certification rows whose key can be a valid SIRET.

    The rows left out are the ones the key quarantine lists; establishment
    rows are kept as they are.
    """
    return build_golden_records(**RegistryTables(spark, base_dir).golden_inputs(), valid_keys_only=True)
