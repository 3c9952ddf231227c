-- One row of pros_ fields per padded SIRET of the lead list, first non-null value in establishment file order.
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments),
leads AS (
  SELECT e.rn, e.siret,
         coalesce(u.denominationUniteLegale, e.enseigne1Etablissement,
                  u.prenom1UniteLegale || ' ' || u.nomUniteLegale) AS company_name,
         e.activitePrincipaleEtablissement, e.trancheEffectifsEtablissement, u.categorieEntreprise,
         regexp_replace(
           regexp_replace(concat_ws(' ', e.numeroVoieEtablissement, e.typeVoieEtablissement,
                                    e.libelleVoieEtablissement, e.codePostalEtablissement,
                                    e.libelleCommuneEtablissement),
                          '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'),
           '^ | $', '', 'g') AS address,
         e.libelleCommuneEtablissement, e.codePostalEtablissement, u.dateCreationUniteLegale,
         e.coordonneeLambertAbscisseEtablissement, e.coordonneeLambertOrdonneeEtablissement
  FROM e JOIN legal_units u ON e.siren = u.siren
  WHERE e.statutDiffusionEtablissement = 'O' AND e.etatAdministratifEtablissement = 'A'
    AND u.statutDiffusionUniteLegale = 'O' AND u.etatAdministratifUniteLegale = 'A'),
c AS (
  SELECT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret,
         company_name AS pros_company_name,
         upper(regexp_replace(activitePrincipaleEtablissement, '[^0-9A-Za-z]', '', 'g')) AS pros_industry_code,
         trancheEffectifsEtablissement AS pros_staff_size,
         categorieEntreprise AS pros_company_type,
         address AS pros_address,
         libelleCommuneEtablissement AS pros_city,
         CASE WHEN length(upper(regexp_replace(codePostalEtablissement, '[^0-9A-Za-z]', '', 'g'))) >= 5
              THEN upper(regexp_replace(codePostalEtablissement, '[^0-9A-Za-z]', '', 'g'))
              ELSE lpad(upper(regexp_replace(codePostalEtablissement, '[^0-9A-Za-z]', '', 'g')), 5, '0') END AS pros_postal_code,
         strftime(dateCreationUniteLegale, '%Y-%m-%d') AS pros_creation_date,
         CAST(coordonneeLambertAbscisseEtablissement AS VARCHAR) AS pros_x_lambert_93,
         CAST(coordonneeLambertOrdonneeEtablissement AS VARCHAR) AS pros_y_lambert_93,
         rn
  FROM leads)
SELECT siret,
  first(pros_company_name ORDER BY rn) FILTER (WHERE pros_company_name IS NOT NULL) AS pros_company_name,
  first(pros_industry_code ORDER BY rn) FILTER (WHERE pros_industry_code IS NOT NULL) AS pros_industry_code,
  first(pros_staff_size ORDER BY rn) FILTER (WHERE pros_staff_size IS NOT NULL) AS pros_staff_size,
  first(pros_company_type ORDER BY rn) FILTER (WHERE pros_company_type IS NOT NULL) AS pros_company_type,
  first(pros_address ORDER BY rn) FILTER (WHERE pros_address IS NOT NULL) AS pros_address,
  first(pros_city ORDER BY rn) FILTER (WHERE pros_city IS NOT NULL) AS pros_city,
  first(pros_postal_code ORDER BY rn) FILTER (WHERE pros_postal_code IS NOT NULL) AS pros_postal_code,
  first(pros_creation_date ORDER BY rn) FILTER (WHERE pros_creation_date IS NOT NULL) AS pros_creation_date,
  first(pros_x_lambert_93 ORDER BY rn) FILTER (WHERE pros_x_lambert_93 IS NOT NULL) AS pros_x_lambert_93,
  first(pros_y_lambert_93 ORDER BY rn) FILTER (WHERE pros_y_lambert_93 IS NOT NULL) AS pros_y_lambert_93
FROM c GROUP BY siret
