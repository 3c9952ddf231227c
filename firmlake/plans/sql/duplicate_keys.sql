-- The 20 most repeated siret values of the golden records among those seen more than once.
WITH golden AS ({{build_golden_records}})
SELECT siret, CAST(count(*) AS BIGINT) AS count FROM golden GROUP BY siret HAVING count(*) > 1
ORDER BY count DESC, siret ASC NULLS LAST LIMIT 20
