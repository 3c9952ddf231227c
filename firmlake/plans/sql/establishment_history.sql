-- Every version of each establishment with the time it was valid.
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments),
l AS (SELECT * EXCLUDE (rn) FROM e QUALIFY row_number() OVER (PARTITION BY siret, dateDernierTraitementEtablissement ORDER BY rn DESC) = 1),
h AS (SELECT l AS r, to_json(struct_pack(a := siren, b := nic, c := statutDiffusionEtablissement, d := etatAdministratifEtablissement,
             e := dateCreationEtablissement, f := enseigne1Etablissement, g := activitePrincipaleEtablissement,
             h := trancheEffectifsEtablissement, i := numeroVoieEtablissement, j := typeVoieEtablissement, k := libelleVoieEtablissement,
             l := codePostalEtablissement, m := libelleCommuneEtablissement, n := coordonneeLambertAbscisseEtablissement,
             o := coordonneeLambertOrdonneeEtablissement)) AS content FROM l),
v AS (SELECT * FROM h QUALIFY lag(content) OVER (PARTITION BY r.siret ORDER BY r.dateDernierTraitementEtablissement) IS DISTINCT FROM content)
SELECT r.siret AS siret, r.siren AS siren, r.nic AS nic, r.statutDiffusionEtablissement AS statutDiffusionEtablissement,
       r.etatAdministratifEtablissement AS etatAdministratifEtablissement, r.dateCreationEtablissement AS dateCreationEtablissement,
       r.enseigne1Etablissement AS enseigne1Etablissement, r.activitePrincipaleEtablissement AS activitePrincipaleEtablissement,
       r.trancheEffectifsEtablissement AS trancheEffectifsEtablissement, r.numeroVoieEtablissement AS numeroVoieEtablissement,
       r.typeVoieEtablissement AS typeVoieEtablissement, r.libelleVoieEtablissement AS libelleVoieEtablissement,
       r.codePostalEtablissement AS codePostalEtablissement, r.libelleCommuneEtablissement AS libelleCommuneEtablissement,
       r.coordonneeLambertAbscisseEtablissement AS coordonneeLambertAbscisseEtablissement,
       r.coordonneeLambertOrdonneeEtablissement AS coordonneeLambertOrdonneeEtablissement,
       r.dateDernierTraitementEtablissement AS valid_from,
       lead(r.dateDernierTraitementEtablissement) OVER (PARTITION BY r.siret ORDER BY r.dateDernierTraitementEtablissement) AS valid_to
FROM v
