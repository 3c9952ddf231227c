-- Clean, distinct, sorted 14-digit lead keys numbered into batches of 100,000.
WITH l AS ({{build_leads}}),
d AS (SELECT regexp_replace(siret, '[^0-9]', '', 'g') AS d FROM l),
c AS (SELECT DISTINCT CASE WHEN length(d) >= 14 THEN d ELSE lpad(d, 14, '0') END AS siret FROM d WHERE d IS NOT NULL)
SELECT siret, CAST((row_number() OVER (ORDER BY siret) - 1) // 100000 + 1 AS INTEGER) AS batch_id
FROM c WHERE length(siret) = 14
