-- One-row coverage of the golden records; distinct counts include NULL as one value.
WITH golden AS ({{build_golden_records}})
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT siret) + max(CASE WHEN siret IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_siret,
       CAST(count(DISTINCT industry_code) + max(CASE WHEN industry_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_industry_code,
       CAST(count(DISTINCT postal_code) + max(CASE WHEN postal_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_postal_code,
       CAST(count(rge_company_name) AS BIGINT) AS rows_with_rge_match
FROM golden
