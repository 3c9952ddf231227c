-- Normalized establishment activity codes with no label in the lookup.
WITH e AS (SELECT upper(regexp_replace(activitePrincipaleEtablissement, '[^0-9A-Za-z]', '', 'g')) AS industry_code FROM establishments),
k AS (SELECT DISTINCT upper(regexp_replace(code_naf, '[^0-9A-Za-z]', '', 'g')) AS industry_code FROM activity_codes)
SELECT industry_code, CAST(count(*) AS BIGINT) AS establishment_rows FROM e
WHERE industry_code IS NOT NULL AND industry_code <> ''
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.industry_code = e.industry_code)
GROUP BY industry_code
