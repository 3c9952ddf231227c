-- One enriched row per key from its latest settled response, else its latest response.
WITH l AS ({{response_labels}}),
r AS (SELECT a.key, a.response_id, a.fetched_at, a.body, l.label, l.settled
      FROM api_responses a JOIN l USING (response_id)),
c AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY settled DESC, fetched_at DESC, response_id DESC) AS k FROM r),
h AS (SELECT key, label, CASE WHEN label = 'success' THEN json_extract(body, '$.results[0]') END AS hit FROM c WHERE k = 1)
SELECT key AS queried_siret, label AS api_status,
       json_extract_string(hit, '$.siren') AS siren,
       json_extract_string(hit, '$.nom_complet') AS nom_complet,
       json_extract_string(hit, '$.nom_raison_sociale') AS nom_raison_sociale,
       json_extract_string(hit, '$.activite_principale') AS activite_principale,
       TRY_CAST(json_extract(hit, '$.nombre_etablissements') AS BIGINT) AS nombre_etablissements,
       CASE WHEN json_type(hit, '$.siege') <> 'NULL' THEN CAST(json_extract(hit, '$.siege') AS VARCHAR) END AS siege,
       CASE WHEN json_type(hit, '$.dirigeants') <> 'NULL' THEN CAST(json_extract(hit, '$.dirigeants') AS VARCHAR) END AS dirigeants,
       CASE WHEN json_type(hit, '$.matching_etablissements') <> 'NULL' THEN CAST(json_extract(hit, '$.matching_etablissements') AS VARCHAR) END AS matching_etablissements,
       CASE WHEN json_type(hit, '$.finances') <> 'NULL' THEN CAST(json_extract(hit, '$.finances') AS VARCHAR) END AS finances
FROM h
