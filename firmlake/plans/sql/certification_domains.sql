-- Qualification rows and distinct firms per work domain and meta-domain.
SELECT domaine, meta_domaine, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END) AS BIGINT) AS firms
FROM certifications GROUP BY ALL
