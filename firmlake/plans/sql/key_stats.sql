-- Rows, distinct siret (NULL counted as one value) and column count of the golden records.
WITH golden AS ({{build_golden_records}})
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT siret) + max(CASE WHEN siret IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_siret,
       CAST(68 AS INTEGER) AS column_count
FROM golden
