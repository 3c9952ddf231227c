-- Unbroken periods of certification per firm and domain: a period starts on a day that is covered while the day before is not.
WITH c AS (
  SELECT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret, domaine AS domain, code_qualification AS code,
         regexp_replace(lien_date_debut, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS a,
         regexp_replace(lien_date_fin, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS b FROM certifications),
d AS (SELECT siret, domain, code, CASE WHEN regexp_full_match(a, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(a AS DATE) END AS a,
             coalesce(CASE WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(b AS DATE) END, DATE '9999-12-30') AS b FROM c),
v AS (SELECT DISTINCT * FROM d WHERE a IS NOT NULL AND b >= a),
s AS (SELECT DISTINCT siret, domain, a FROM v WHERE NOT EXISTS (
        SELECT 1 FROM v o WHERE o.siret IS NOT DISTINCT FROM v.siret AND o.domain IS NOT DISTINCT FROM v.domain AND o.a < v.a AND o.b >= v.a - 1)),
p AS (SELECT v.*, (SELECT max(s.a) FROM s WHERE s.siret IS NOT DISTINCT FROM v.siret AND s.domain IS NOT DISTINCT FROM v.domain AND s.a <= v.a) AS valid_from FROM v)
SELECT siret, domain, valid_from, nullif(max(b), DATE '9999-12-30') AS valid_to, count(DISTINCT code) AS qualifications
FROM p GROUP BY siret, domain, valid_from
