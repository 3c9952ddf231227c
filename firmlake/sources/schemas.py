"""Declared schemas of the registry input tables.

Reading with a declared schema skips footer inference (which, over thousands
of files, is a job of its own) and fixes the types the jobs rely on.  A stored
table may carry more columns; only these are read.
"""

from __future__ import annotations

TABLE_SCHEMAS = {
    "legal_units": (
        "siren string, statutDiffusionUniteLegale string, etatAdministratifUniteLegale string, "
        "denominationUniteLegale string, nomUniteLegale string, prenom1UniteLegale string, "
        "categorieEntreprise string, dateCreationUniteLegale date, trancheEffectifsUniteLegale string, "
        "categorieJuridiqueUniteLegale string, dateDernierTraitementUniteLegale timestamp"),
    "establishments": (
        "siret string, siren string, nic string, statutDiffusionEtablissement string, "
        "etatAdministratifEtablissement string, dateCreationEtablissement date, enseigne1Etablissement string, "
        "activitePrincipaleEtablissement string, trancheEffectifsEtablissement string, "
        "numeroVoieEtablissement string, typeVoieEtablissement string, libelleVoieEtablissement string, "
        "codePostalEtablissement string, libelleCommuneEtablissement string, "
        "coordonneeLambertAbscisseEtablissement double, coordonneeLambertOrdonneeEtablissement double, "
        "dateDernierTraitementEtablissement timestamp"),
    "registrations": (
        "denomination string, siren string, nic string, forme_juridique string, code_ape string, "
        "secteur_activite string, adresse string, code_postal string, ville string, num_departement string, "
        "nom_departement string, region string, date_immatriculation string, date_radiation string, "
        "statut string, geolocalisation string"),
    "certifications": (
        "siret string, nom_entreprise string, adresse string, code_postal string, commune string, "
        "latitude string, longitude string, telephone string, email string, site_internet string, "
        "code_qualification string, nom_qualification string, url_qualification string, "
        "nom_certificat string, domaine string, meta_domaine string, organisme string, particulier string, "
        "lien_date_debut string, lien_date_fin string"),
    "activity_codes": "code_naf string, intitule_naf string, intitule_naf_65 string, intitule_naf_40 string",
    "postal_places": "code_postal string, nom_de_la_commune string, latitude string, longitude string",
    "postal_departments": "Code_postal string, Nom_de_la_commune string, Departement string",
    "postal_routing": "Code_postal string, Nom_de_la_commune string, Libelle_acheminement string, Ligne_5 string",
    "api_responses": (
        "response_id bigint, key string, run_id int, fetched_at timestamp, http_status int, body string, "
        "error string"),
    "endpoints": "name string, url_template string, kind string",
    "probe_attempts": (
        "attempt_id bigint, name string, siret string, http_status int, body string, error string, "
        "probed_at timestamp"),
}
