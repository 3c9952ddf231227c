-- Key repetition of each raw source before collapsing (NULL is one key).
WITH k AS (
  SELECT 'establishments' AS src, siret AS k FROM establishments
  UNION ALL SELECT 'registrations',
         CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END
         || CASE WHEN length(nic) >= 5 THEN nic ELSE lpad(nic, 5, '0') END FROM registrations
  UNION ALL SELECT 'certifications', CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END FROM certifications
  UNION ALL SELECT 'activity_codes', upper(regexp_replace(code_naf, '[^0-9A-Za-z]', '', 'g')) FROM activity_codes),
g AS (SELECT src, k, count(*) AS n FROM k GROUP BY src, k)
SELECT src AS source, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys
FROM g GROUP BY src
