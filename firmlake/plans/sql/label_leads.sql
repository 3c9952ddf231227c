-- Lead list with English names and activity labels joined on the raw lookup code.
WITH leads AS ({{build_leads}})
SELECT l.siret, l.company_name,
       regexp_replace(l.activitePrincipaleEtablissement, '^([^.]*)\.', '\1') AS industry_code,
       l.trancheEffectifsEtablissement AS staff_size_range,
       l.categorieEntreprise AS company_type,
       l.address,
       l.libelleCommuneEtablissement AS city,
       l.codePostalEtablissement AS zip_code,
       l.dateCreationUniteLegale AS creation_date,
       l.coordonneeLambertAbscisseEtablissement AS x_lambert_93,
       l.coordonneeLambertOrdonneeEtablissement AS y_lambert_93,
       a.intitule_naf AS industry_description,
       a.intitule_naf_65 AS industry_group_65,
       a.intitule_naf_40 AS industry_sector_40
FROM leads l
LEFT JOIN activity_codes a
  ON a.code_naf = regexp_replace(l.activitePrincipaleEtablissement, '^([^.]*)\.', '\1')
