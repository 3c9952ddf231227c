-- Leads with the facts of the latest response that found their company.
WITH l AS ({{response_labels}}),
p AS ({{prepare_prospects}}),
r AS (SELECT substr(a.key, 1, 9) AS siren, a.fetched_at, a.response_id, json_extract(a.body, '$.results[0]') AS hit
      FROM api_responses a JOIN l USING (response_id) WHERE l.label = 'success'),
f AS (SELECT * FROM r WHERE json_extract_string(hit, '$.siren') = siren
      QUALIFY row_number() OVER (PARTITION BY siren ORDER BY fetched_at DESC, response_id DESC) = 1),
y AS (SELECT siren, unnest(json_keys(hit, '$.finances')) AS year, hit FROM f WHERE json_type(hit, '$.finances') = 'OBJECT'),
m AS (SELECT siren, CAST(year AS INTEGER) AS year, CAST(json_extract(hit, '$.finances.' || year || '.ca') AS DOUBLE) AS ca FROM y
      WHERE regexp_full_match(year, '[0-9]{4}') AND json_type(hit, '$.finances.' || year || '.ca') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
      QUALIFY row_number() OVER (PARTITION BY siren ORDER BY year DESC) = 1)
SELECT p.siret, p.pros_company_name AS company_name, TRY_CAST(json_extract(f.hit, '$.nombre_etablissements') AS BIGINT) AS establishments,
       json_extract_string(f.hit, '$.siege.siret') AS head_office_siret, m.year AS revenue_year, m.ca AS revenue
FROM p LEFT JOIN f ON f.siren = substr(p.siret, 1, 9) LEFT JOIN m ON m.siren = f.siren
