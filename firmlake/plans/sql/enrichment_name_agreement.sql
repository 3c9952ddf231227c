-- Whether the API name agrees with the golden name, per successfully enriched key.
WITH e AS ({{enrich_responses}}), g AS ({{build_golden_records}}),
n AS (SELECT siret, min(company_name) AS golden_name FROM g GROUP BY siret),
j AS (SELECT n.siret, n.golden_name, e.nom_complet AS api_name FROM e JOIN n ON n.siret = e.queried_siret
      WHERE e.api_status = 'success'),
f AS (SELECT *,
             regexp_replace(regexp_replace(lower(upper(golden_name)), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS a,
             regexp_replace(regexp_replace(lower(upper(api_name)), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS b
      FROM j)
SELECT siret, golden_name, api_name, coalesce(a = b, false) AS agree FROM f
