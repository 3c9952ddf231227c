-- Leads per department (postal prefix) and staff range.
SELECT CASE WHEN length(codePostalEtablissement) >= 2 THEN substr(codePostalEtablissement, 1, 2) END AS department,
       trancheEffectifsEtablissement AS staff_range,
       CAST(count(*) AS BIGINT) AS leads, CAST(count(DISTINCT siret) AS BIGINT) AS distinct_sirets
FROM ({{build_leads}}) GROUP BY ALL
