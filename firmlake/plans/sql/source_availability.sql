-- Per endpoint, the earliest ok probe with a clean 14-digit sample key.
WITH v AS ({{endpoint_attempt_verdicts}}),
c AS (SELECT v.*, p.siret FROM v JOIN probe_attempts p USING (attempt_id)
      WHERE regexp_full_match(p.siret, '[0-9]{14}') AND v.ok),
f AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY attempt_id) AS k FROM c)
SELECT e.name, e.url_template, e.kind, f.attempt_id IS NOT NULL AS works_without_api_key,
       CAST(f.status AS INTEGER) AS status_code, f.siret AS sample_siret,
       CASE WHEN f.attempt_id IS NOT NULL THEN 'ok' ELSE 'no_success_on_samples' END AS reason,
       f.url AS sample_url
FROM endpoints e LEFT JOIN (SELECT * FROM f WHERE k = 1) f ON f.name = e.name
