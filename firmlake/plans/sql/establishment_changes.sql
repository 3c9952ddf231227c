-- Per establishment, the fields that differ between its two most recent extract rows
-- (processing stamp, then file order; a NULL stamp sorts first).
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments),
r AS (SELECT *, row_number() OVER (PARTITION BY siret
                                   ORDER BY dateDernierTraitementEtablissement DESC NULLS LAST, rn DESC) AS k
      FROM e WHERE siret IS NOT NULL),
pairs AS (
    SELECT a.siret,
           b.dateDernierTraitementEtablissement AS previous_stamp,
           a.dateDernierTraitementEtablissement AS latest_stamp,
           concat_ws(',',
               CASE WHEN a.siren IS DISTINCT FROM b.siren THEN 'siren' END,
               CASE WHEN a.nic IS DISTINCT FROM b.nic THEN 'nic' END,
               CASE WHEN a.statutDiffusionEtablissement IS DISTINCT FROM b.statutDiffusionEtablissement THEN 'statutDiffusionEtablissement' END,
               CASE WHEN a.etatAdministratifEtablissement IS DISTINCT FROM b.etatAdministratifEtablissement THEN 'etatAdministratifEtablissement' END,
               CASE WHEN a.dateCreationEtablissement IS DISTINCT FROM b.dateCreationEtablissement THEN 'dateCreationEtablissement' END,
               CASE WHEN a.enseigne1Etablissement IS DISTINCT FROM b.enseigne1Etablissement THEN 'enseigne1Etablissement' END,
               CASE WHEN a.activitePrincipaleEtablissement IS DISTINCT FROM b.activitePrincipaleEtablissement THEN 'activitePrincipaleEtablissement' END,
               CASE WHEN a.trancheEffectifsEtablissement IS DISTINCT FROM b.trancheEffectifsEtablissement THEN 'trancheEffectifsEtablissement' END,
               CASE WHEN a.numeroVoieEtablissement IS DISTINCT FROM b.numeroVoieEtablissement THEN 'numeroVoieEtablissement' END,
               CASE WHEN a.typeVoieEtablissement IS DISTINCT FROM b.typeVoieEtablissement THEN 'typeVoieEtablissement' END,
               CASE WHEN a.libelleVoieEtablissement IS DISTINCT FROM b.libelleVoieEtablissement THEN 'libelleVoieEtablissement' END,
               CASE WHEN a.codePostalEtablissement IS DISTINCT FROM b.codePostalEtablissement THEN 'codePostalEtablissement' END,
               CASE WHEN a.libelleCommuneEtablissement IS DISTINCT FROM b.libelleCommuneEtablissement THEN 'libelleCommuneEtablissement' END,
               CASE WHEN a.coordonneeLambertAbscisseEtablissement IS DISTINCT FROM b.coordonneeLambertAbscisseEtablissement THEN 'coordonneeLambertAbscisseEtablissement' END,
               CASE WHEN a.coordonneeLambertOrdonneeEtablissement IS DISTINCT FROM b.coordonneeLambertOrdonneeEtablissement THEN 'coordonneeLambertOrdonneeEtablissement' END) AS changed_fields,
           0
             + CAST(a.siren IS DISTINCT FROM b.siren AS INTEGER)
             + CAST(a.nic IS DISTINCT FROM b.nic AS INTEGER)
             + CAST(a.statutDiffusionEtablissement IS DISTINCT FROM b.statutDiffusionEtablissement AS INTEGER)
             + CAST(a.etatAdministratifEtablissement IS DISTINCT FROM b.etatAdministratifEtablissement AS INTEGER)
             + CAST(a.dateCreationEtablissement IS DISTINCT FROM b.dateCreationEtablissement AS INTEGER)
             + CAST(a.enseigne1Etablissement IS DISTINCT FROM b.enseigne1Etablissement AS INTEGER)
             + CAST(a.activitePrincipaleEtablissement IS DISTINCT FROM b.activitePrincipaleEtablissement AS INTEGER)
             + CAST(a.trancheEffectifsEtablissement IS DISTINCT FROM b.trancheEffectifsEtablissement AS INTEGER)
             + CAST(a.numeroVoieEtablissement IS DISTINCT FROM b.numeroVoieEtablissement AS INTEGER)
             + CAST(a.typeVoieEtablissement IS DISTINCT FROM b.typeVoieEtablissement AS INTEGER)
             + CAST(a.libelleVoieEtablissement IS DISTINCT FROM b.libelleVoieEtablissement AS INTEGER)
             + CAST(a.codePostalEtablissement IS DISTINCT FROM b.codePostalEtablissement AS INTEGER)
             + CAST(a.libelleCommuneEtablissement IS DISTINCT FROM b.libelleCommuneEtablissement AS INTEGER)
             + CAST(a.coordonneeLambertAbscisseEtablissement IS DISTINCT FROM b.coordonneeLambertAbscisseEtablissement AS INTEGER)
             + CAST(a.coordonneeLambertOrdonneeEtablissement IS DISTINCT FROM b.coordonneeLambertOrdonneeEtablissement AS INTEGER) AS changed_count
    FROM r a JOIN r b ON a.siret = b.siret AND a.k = 1 AND b.k = 2)
SELECT * FROM pairs WHERE changed_count > 0
