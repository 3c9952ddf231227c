-- Normalized activity codes listed more than once in the lookup.
SELECT industry_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT industry_description) AS BIGINT) AS descriptions
FROM ({{prepare_activity_codes}}) GROUP BY industry_code HAVING count(*) > 1
