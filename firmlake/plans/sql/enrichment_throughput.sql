-- Per enrichment run: responses, keys, settled rows and failures by kind.
WITH l AS ({{response_labels}}),
r AS (SELECT a.run_id, a.key, a.fetched_at, l.label, l.settled FROM api_responses a JOIN l USING (response_id))
SELECT run_id, CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT key) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE settled) AS BIGINT) AS settled,
       CAST(count(*) FILTER (WHERE label = 'rate_limited') AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE label = 'network_error') AS BIGINT) AS network_error,
       CAST(count(*) FILTER (WHERE label = 'api_error') AS BIGINT) AS api_error,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM r GROUP BY run_id
