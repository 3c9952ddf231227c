-- One stock row per active, publishable establishment SIRET, left-joined to active, publishable units.
WITH e AS (SELECT *, row_number() OVER () AS erow FROM establishments),
u AS (SELECT *, row_number() OVER () AS urow FROM legal_units),
ef AS (SELECT *, CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END AS k
       FROM e WHERE statutDiffusionEtablissement = 'O' AND etatAdministratifEtablissement = 'A'),
uf AS (SELECT *, CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END AS k
       FROM u WHERE statutDiffusionUniteLegale = 'O' AND etatAdministratifUniteLegale = 'A'),
c AS (
  SELECT CASE WHEN length(ef.siret) >= 14 THEN ef.siret ELSE lpad(ef.siret, 14, '0') END AS siret,
         ef.k AS stock_siren,
         upper(regexp_replace(ef.activitePrincipaleEtablissement, '[^0-9A-Za-z]', '', 'g')) AS stock_industry_code,
         ef.trancheEffectifsEtablissement AS stock_staff_size,
         CASE WHEN length(upper(regexp_replace(ef.codePostalEtablissement, '[^0-9A-Za-z]', '', 'g'))) >= 5
              THEN upper(regexp_replace(ef.codePostalEtablissement, '[^0-9A-Za-z]', '', 'g'))
              ELSE lpad(upper(regexp_replace(ef.codePostalEtablissement, '[^0-9A-Za-z]', '', 'g')), 5, '0') END AS stock_postal_code,
         ef.libelleCommuneEtablissement AS stock_city,
         regexp_replace(
           regexp_replace(concat_ws(' ', ef.numeroVoieEtablissement, ef.typeVoieEtablissement,
                                    ef.libelleVoieEtablissement, ef.codePostalEtablissement,
                                    ef.libelleCommuneEtablissement),
                          '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'),
           '^ | $', '', 'g') AS stock_address,
         CAST(ef.coordonneeLambertAbscisseEtablissement AS VARCHAR) AS stock_x_lambert_93,
         CAST(ef.coordonneeLambertOrdonneeEtablissement AS VARCHAR) AS stock_y_lambert_93,
         CASE WHEN uf.k IS NOT NULL THEN
           regexp_replace(coalesce(uf.denominationUniteLegale, uf.nomUniteLegale, uf.prenom1UniteLegale, ''),
                          '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') END AS stock_company_name,
         uf.categorieEntreprise AS stock_company_type,
         strftime(uf.dateCreationUniteLegale, '%Y-%m-%d') AS stock_creation_date,
         ef.erow, coalesce(uf.urow, -1) AS urow
  FROM ef LEFT JOIN uf ON ef.k = uf.k)
SELECT siret,
  first(stock_siren ORDER BY erow, urow) FILTER (WHERE stock_siren IS NOT NULL) AS stock_siren,
  first(stock_industry_code ORDER BY erow, urow) FILTER (WHERE stock_industry_code IS NOT NULL) AS stock_industry_code,
  first(stock_staff_size ORDER BY erow, urow) FILTER (WHERE stock_staff_size IS NOT NULL) AS stock_staff_size,
  first(stock_postal_code ORDER BY erow, urow) FILTER (WHERE stock_postal_code IS NOT NULL) AS stock_postal_code,
  first(stock_city ORDER BY erow, urow) FILTER (WHERE stock_city IS NOT NULL) AS stock_city,
  first(stock_address ORDER BY erow, urow) FILTER (WHERE stock_address IS NOT NULL) AS stock_address,
  first(stock_x_lambert_93 ORDER BY erow, urow) FILTER (WHERE stock_x_lambert_93 IS NOT NULL) AS stock_x_lambert_93,
  first(stock_y_lambert_93 ORDER BY erow, urow) FILTER (WHERE stock_y_lambert_93 IS NOT NULL) AS stock_y_lambert_93,
  first(stock_company_name ORDER BY erow, urow) FILTER (WHERE stock_company_name IS NOT NULL) AS stock_company_name,
  first(stock_company_type ORDER BY erow, urow) FILTER (WHERE stock_company_type IS NOT NULL) AS stock_company_type,
  first(stock_creation_date ORDER BY erow, urow) FILTER (WHERE stock_creation_date IS NOT NULL) AS stock_creation_date
FROM c GROUP BY siret
