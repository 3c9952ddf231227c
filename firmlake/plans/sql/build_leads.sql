-- Lead list: active, publishable establishments of active, publishable legal units.
SELECT e.siret,
       coalesce(u.denominationUniteLegale, e.enseigne1Etablissement,
                u.prenom1UniteLegale || ' ' || u.nomUniteLegale) AS company_name,
       e.activitePrincipaleEtablissement,
       e.trancheEffectifsEtablissement,
       u.categorieEntreprise,
       regexp_replace(
         regexp_replace(concat_ws(' ', e.numeroVoieEtablissement, e.typeVoieEtablissement,
                                  e.libelleVoieEtablissement, e.codePostalEtablissement,
                                  e.libelleCommuneEtablissement),
                        '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'),
         '^ | $', '', 'g') AS address,
       e.libelleCommuneEtablissement,
       e.codePostalEtablissement,
       u.dateCreationUniteLegale,
       e.coordonneeLambertAbscisseEtablissement,
       e.coordonneeLambertOrdonneeEtablissement
FROM establishments e
JOIN legal_units u ON e.siren = u.siren
WHERE e.statutDiffusionEtablissement = 'O' AND e.etatAdministratifEtablissement = 'A'
  AND u.statutDiffusionUniteLegale = 'O' AND u.etatAdministratifUniteLegale = 'A'
