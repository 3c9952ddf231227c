-- Distinct certified leads per certification domain.
WITH l AS (SELECT DISTINCT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret FROM ({{build_leads}})),
c AS (SELECT DISTINCT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret, domaine FROM certifications)
SELECT c.domaine, CAST(count(*) AS BIGINT) AS leads FROM l JOIN c ON l.siret = c.siret GROUP BY c.domaine
