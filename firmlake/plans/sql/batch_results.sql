-- Result of every exported key that has one, with the two outcomes success and no_data.
SELECT b.batch_id, e.* REPLACE (CASE WHEN e.api_status = 'success' THEN 'success' ELSE 'no_data' END AS api_status)
FROM ({{export_key_batches}}) b JOIN ({{enrich_responses}}) e ON e.queried_siret = b.siret
WHERE e.api_status <> 'rate_limited'
