"""Completing what the sources leave open: facts and places of leads, and keys of quarantined rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.normalize import compose_siret, digits_only, pad_identifier, siren_of, siret_problem, strip_unicode
from firmlake.functions.responses import NUMERIC_TYPE
from firmlake.operators.consolidate import lookup_join
from firmlake.plans import enrichment, registry
from firmlake.plans.leads import MISSING_POSTAL_CODES
from firmlake.sources.tables import read_table

# ---------------------------------------------------------------- what the search API knows about a lead's company


def latest_revenue(finances: Column) -> Column:
    """``struct(year, ca)`` of the last year whose revenue (``ca``) is a number, from JSON with a member per year."""
    years = F.map_entries(F.from_json(finances, "map<string,string>"))

    def figure(entry: Column) -> Column:
        ca = F.try_variant_get(F.try_parse_json(entry["value"]), "$.ca", "variant")
        number = F.when(F.schema_of_variant(ca).rlike(NUMERIC_TYPE), F.try_variant_get(ca, "$", "double"))
        return F.struct(F.when(entry["key"].rlike("^[0-9]{4}$"), entry["key"].cast("int")).alias("year"), number.alias("ca"))

    return F.array_max(F.filter(F.transform(years, figure), lambda f: f["year"].isNotNull() & f["ca"].isNotNull()))


def company_facts(responses: DataFrame) -> DataFrame:
    """Per SIREN, the facts of the latest successful response whose first hit is that company."""
    found = enrichment.label_responses(responses).where("label = 'success'") \
        .select(siren_of("key").alias("siren"), "fetched_at", "response_id", enrichment.first_hit(F.col("body")).alias("hit")) \
        .withColumn("h", F.from_json("hit", "siren string, nombre_etablissements bigint, siege string, finances string")) \
        .where(F.col("h.siren") == F.col("siren"))
    facts = F.struct(F.col("h.nombre_etablissements").alias("establishments"), F.get_json_object("h.siege", "$.siret").alias("head_office_siret"),
                     F.col("h.finances").alias("finances"))
    return found.groupBy("siren").agg(F.max_by(facts, F.struct("fetched_at", "response_id")).alias("f")) \
        .select("siren", "f.establishments", "f.head_office_siret", latest_revenue(F.col("f.finances")).alias("r")) \
        .select("siren", "establishments", "head_office_siret", F.col("r.year").alias("revenue_year"), F.col("r.ca").alias("revenue"))


def enriched_leads(prospects: DataFrame, responses: DataFrame) -> DataFrame:
    """Every lead with its company's number of establishments, head office and latest revenue.

    Facts belong to the company: a response to any of its keys serves all of its leads.
    """
    leads = prospects.select("siret", F.col("pros_company_name").alias("company_name"), siren_of("siret").alias("siren"))
    # One row per company against all leads: rebalanced, so that a company of very many leads can be split.
    return leads.join(company_facts(responses).hint("rebalance"), "siren", "left").drop("siren")


# ---------------------------------------------------------------- places of leads

# Lambert-93: the ellipsoid's long half axis (metres) and squared flattening term, the two parallels, the
# latitude and longitude of the origin (degrees), and the coordinates given to the origin (metres).
AXIS, FLATTENING = 6378137.0, 1 / 298.257222101
PARALLELS, ORIGIN = (44.0, 49.0), (46.5, 3.0)
OFFSET_X, OFFSET_Y = 700_000.0, 6_600_000.0
# Where positions in metropolitan France lie (metres).
X_RANGE, Y_RANGE = (0, 1_300_000), (6_000_000, 7_200_000)


def lambert_to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a Lambert-93 position, in degrees on the same datum."""
    e = math.sqrt(FLATTENING * (2 - FLATTENING))

    def isometric(degrees: float) -> float:
        s = math.sin(math.radians(degrees))
        return math.atanh(s) - e * math.atanh(e * s)

    def radius(degrees: float) -> float:
        """Distance to the axis of the earth on a parallel."""
        s = math.sin(math.radians(degrees))
        return AXIS * math.cos(math.radians(degrees)) / math.sqrt(1 - (e * s) ** 2)

    south, north = PARALLELS
    cone = math.log(radius(south) / radius(north)) / (isometric(north) - isometric(south))
    tip = radius(south) / cone * math.exp(cone * isometric(south))
    down = F.lit(tip * math.exp(-cone * isometric(ORIGIN[0])) + OFFSET_Y) - y
    right = x - OFFSET_X
    height = -F.log(F.hypot(right, down) / tip) / cone
    # The latitude's sine solves s = tanh(height + e * atanh(e * s)); each step gains more than two digits.
    sine = F.tanh(height)
    for _ in range(7):
        sine = F.tanh(height + e * F.atanh(e * sine))
    return F.degrees(F.asin(sine)), F.degrees(F.atan2(right, down) / cone) + ORIGIN[1]


def _decimal(text: str) -> Column:
    number = strip_unicode(text)
    return F.when(number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), number.try_cast("double"))


def locate_leads(prospects: DataFrame, postal: DataFrame) -> DataFrame:
    """Every lead with ``latitude``, ``longitude`` and what located it: its ``position``, else its ``postal_code``."""
    x, y = (F.col(c).try_cast("double") for c in ("pros_x_lambert_93", "pros_y_lambert_93"))
    latitude, longitude = lambert_to_degrees(x, y)
    own = F.when(x.between(*X_RANGE) & y.between(*Y_RANGE),
                 F.struct(latitude.alias("latitude"), longitude.alias("longitude"), F.lit("position").alias("located_by")))
    lat, lon = _decimal("lat_ref"), _decimal("lon_ref")
    places = postal.select(F.col("postal_code").alias("pros_postal_code"), F.struct(
        lat.alias("latitude"), lon.alias("longitude"), F.lit("postal_code").alias("located_by")).alias("place")) \
        .where(lat.between(-90, 90) & lon.between(-180, 180) & ~F.col("postal_code").isin(MISSING_POSTAL_CODES))
    return lookup_join(prospects.select("siret", "pros_postal_code", own.alias("own")), places, "pros_postal_code") \
        .select("siret", F.coalesce("own", "place").alias("at")).select("siret", "at.*")


# ---------------------------------------------------------------- keys of quarantined rows

def _padded_digits(column: str, width: int) -> Column:
    """The value's digits, padded; NULL without any digit."""
    return pad_identifier(F.nullif(digits_only(column), F.lit("")), width)


def split_repaired(rows: DataFrame, est: DataFrame, key: Column, digits: Column, siren: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a possible key, and the others with ``siret``, ``reason`` and ``repaired_siret``.

    ``key`` is a row's SIRET as it stands, ``digits`` what it would be without the
    signs between them, ``siren`` its company.  A repaired key is that of an
    establishment; with only the company known, of its only one.
    """
    marked = rows.withColumns({"siret_": key, "reason": siret_problem(key)})
    bad = marked.where("reason is not null").withColumns(
        {"_digits": F.when(F.col("reason") != "null_key", digits), "_siren": F.when(F.col("reason") == "null_key", siren)})
    # Few rows are asked for, so the establishments are narrowed down before any of them is shuffled.
    whole = est.select(F.col("siret").alias("_digits")).join(bad.select("_digits").distinct(), "_digits", "left_semi").distinct() \
        .withColumn("_exact", F.col("_digits"))
    only = est.select(F.col("siren").alias("_siren"), "siret").join(bad.select("_siren").distinct(), "_siren", "left_semi") \
        .groupBy("_siren").agg(F.min("siret").alias("_only"), F.max("siret").alias("_last")).where("_only = _last").drop("_last")
    repaired = bad.join(whole, "_digits", "left").join(only, "_siren", "left") \
        .withColumn("repaired_siret", F.coalesce("_exact", "_only")).drop("_digits", "_siren", "_exact", "_only")
    return marked.where("reason is null").drop("siret_", "reason"), repaired


def _registrations(reg: DataFrame, est: DataFrame) -> tuple[DataFrame, DataFrame]:
    siren, nic = _padded_digits("siren", 9), _padded_digits("nic", 5)
    return split_repaired(reg, est, compose_siret(pad_identifier("siren", 9), pad_identifier("nic", 5)), compose_siret(siren, nic), siren)


def _certifications(cert: DataFrame, est: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_repaired(cert, est, pad_identifier("siret", 14), _padded_digits("siret", 14), F.lit(None).cast("string"))


def repair_source_keys(reg: DataFrame, cert: DataFrame, est: DataFrame) -> DataFrame:
    """Every quarantined row with the establishment it belongs to, where exactly one can be meant."""
    parts = [repaired.select(F.lit(source).alias("source"), F.col("siret_").alias("siret"), "reason", F.col(name).alias("company_name"), "repaired_siret")
             for source, name, (_, repaired) in (("registrations", "denomination", _registrations(reg, est)),
                                                 ("certifications", "nom_entreprise", _certifications(cert, est)))]
    return parts[0].unionByName(parts[1])


def repaired_sources(reg: DataFrame, cert: DataFrame, est: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registrations and certifications for the merge: rows with a possible key, and repaired ones under their new key."""
    valid_reg, bad_reg = _registrations(reg, est)
    valid_cert, bad_cert = _certifications(cert, est)
    new = F.col("repaired_siret")
    bad_reg = bad_reg.where(new.isNotNull()).withColumns({"siren": siren_of(new), "nic": F.substring(new, 10, 5)})
    bad_cert = bad_cert.where(new.isNotNull()).withColumn("siret", new)
    return valid_reg.unionByName(bad_reg.select(valid_reg.columns)), valid_cert.unionByName(bad_cert.select(valid_cert.columns))


# ---------------------------------------------------------------- from stored tables

def leads_with_company_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_leads(registry.prospects(spark, base_dir), enrichment.responses(spark, base_dir))


def located_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return locate_leads(registry.prospects(spark, base_dir), registry.postal_reference(spark, base_dir))


def repaired_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair_source_keys(*[read_table(spark, base_dir, t) for t in ("registrations", "certifications", "establishments")])


def golden_records_with_repaired_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden records from all rows whose key is valid or could be repaired."""
    inputs = registry.RegistryTables(spark, base_dir).golden_inputs()
    reg, cert = repaired_sources(inputs["reg"], inputs["cert"], inputs["est"])
    return registry.build_golden_records(**inputs | {"reg": reg, "cert": cert})
