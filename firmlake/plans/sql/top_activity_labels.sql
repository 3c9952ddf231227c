-- The 20 most frequent golden-record activity descriptions.
WITH golden AS ({{build_golden_records}})
SELECT industry_description, CAST(count(*) AS BIGINT) AS count FROM golden GROUP BY industry_description
ORDER BY count DESC, industry_description ASC NULLS LAST LIMIT 20
