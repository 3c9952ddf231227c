-- Non-null values per lead column after exact duplicate leads are removed.
WITH leads AS (SELECT DISTINCT * FROM ({{build_leads}}))
SELECT CAST(count(siret) AS BIGINT) AS siret, CAST(count(company_name) AS BIGINT) AS company_name,
       CAST(count(activitePrincipaleEtablissement) AS BIGINT) AS activitePrincipaleEtablissement,
       CAST(count(trancheEffectifsEtablissement) AS BIGINT) AS trancheEffectifsEtablissement,
       CAST(count(categorieEntreprise) AS BIGINT) AS categorieEntreprise,
       CAST(count(address) AS BIGINT) AS address,
       CAST(count(libelleCommuneEtablissement) AS BIGINT) AS libelleCommuneEtablissement,
       CAST(count(codePostalEtablissement) AS BIGINT) AS codePostalEtablissement,
       CAST(count(dateCreationUniteLegale) AS BIGINT) AS dateCreationUniteLegale,
       CAST(count(coordonneeLambertAbscisseEtablissement) AS BIGINT) AS coordonneeLambertAbscisseEtablissement,
       CAST(count(coordonneeLambertOrdonneeEtablissement) AS BIGINT) AS coordonneeLambertOrdonneeEtablissement
FROM leads
