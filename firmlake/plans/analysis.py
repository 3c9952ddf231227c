"""Analyses over the registry: linked certified firms and proposed activity codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import normalize_industry_code, pad_identifier
from firmlake.operators.activity_model import fit_activity_model, predict_activity, text_features
from firmlake.operators.consolidate import lookup_join
from firmlake.operators.graph import component_sizes, connected_components
from firmlake.session import checkpoint_dir
from firmlake.sources.tables import read_table

# Contact columns whose shared values link two certified firms.
CONTACT_COLUMNS = ["telephone", "email", "site_internet"]


def link_certified_firms(cert: DataFrame) -> DataFrame:
    """Certified establishments grouped by shared phone, e-mail or website (transitively).

    ``group_id`` is the smallest SIRET of the group and ``group_size`` its
    number of establishments; firms sharing nothing form groups of one.
    """
    keyed = cert.select(pad_identifier("siret", 14).alias("node"), *CONTACT_COLUMNS)
    nodes = keyed.select("node").where(F.col("node").isNotNull())
    contacts = None
    for c in CONTACT_COLUMNS:
        one = keyed.where(F.col(c).isNotNull() & (F.col(c) != "") & F.col("node").isNotNull()) \
            .select("node", F.concat(F.lit(c + ":"), F.col(c)).alias("value"))
        contacts = one if contacts is None else contacts.unionByName(one)
    groups = component_sizes(connected_components(nodes, contacts))
    return groups.select(F.col("node").alias("siret"), F.col("component").alias("group_id"),
                         F.col("component_size").alias("group_size"))


def establishment_texts(est: DataFrame, units: DataFrame) -> DataFrame:
    """Per establishment row: SIRET, normalized activity code and the words of its names and address."""
    u = units.select("siren", "denominationUniteLegale", "nomUniteLegale", "prenom1UniteLegale")
    j = est.join(u, "siren", "left")
    text = text_features(F.col("denominationUniteLegale"), F.col("enseigne1Etablissement"),
                         F.col("nomUniteLegale"), F.col("prenom1UniteLegale"), F.col("typeVoieEtablissement"),
                         F.col("libelleVoieEtablissement"), F.col("libelleCommuneEtablissement"))
    return j.select("siret", normalize_industry_code("activitePrincipaleEtablissement").alias("industry_code"),
                    text.alias("text"))


def propose_activity_codes(est: DataFrame, units: DataFrame, codes: DataFrame) -> DataFrame:
    """Train on establishments whose code is in the lookup; propose codes for those without one."""
    checkpoint_dir(est.sparkSession)
    # Fitting reads the rows several times, so the establishments are joined once.
    rows = establishment_texts(est, units).checkpoint()
    known = codes.select(normalize_industry_code("code_naf").alias("industry_code"),
                         F.col("intitule_naf").alias("industry_description")) \
        .groupBy("industry_code").agg(F.min("industry_description").alias("industry_description"))
    train = lookup_join(rows, known.select("industry_code"), "industry_code", "left_semi")
    model = fit_activity_model(train)
    missing = rows.where(F.col("industry_code").isNull() | (F.col("industry_code") == ""))
    scored = predict_activity(model, missing).select("siret", "predicted_industry_code", "probability")
    labelled = lookup_join(scored, known.withColumnRenamed("industry_code", "predicted_industry_code"),
                           "predicted_industry_code", "left")
    return labelled.select("siret", "predicted_industry_code", "industry_description", "probability")


def certified_firm_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_certified_firms(read_table(spark, base_dir, "certifications"))


def proposed_activity_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return propose_activity_codes(read_table(spark, base_dir, "establishments"),
                                  read_table(spark, base_dir, "legal_units"),
                                  read_table(spark, base_dir, "activity_codes"))
