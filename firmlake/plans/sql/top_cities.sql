-- The 20 most frequent golden-record cities.
WITH golden AS ({{build_golden_records}})
SELECT city, CAST(count(*) AS BIGINT) AS count FROM golden GROUP BY city
ORDER BY count DESC, city ASC NULLS LAST LIMIT 20
