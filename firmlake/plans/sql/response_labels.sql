-- Outcome label of every logged search-API response and whether it settles the key.
WITH l AS (
  SELECT response_id, key, run_id,
         CASE WHEN http_status = 0 THEN 'network_error'
              WHEN http_status = 429 THEN 'rate_limited'
              WHEN http_status = 404 THEN 'not_found'
              WHEN http_status IN (500, 502, 503, 504) THEN 'network_error'
              WHEN http_status <> 200 THEN 'api_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'network_error'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
                   AND json_array_length(body, '$.results') >= 1 THEN 'success'
              WHEN json_type(body) = 'OBJECT' THEN coalesce(json_extract_string(body, '$.error'), 'no_data')
              ELSE 'unknown' END AS label
  FROM api_responses)
SELECT response_id, key, run_id, label, label NOT IN ('api_error', 'network_error', 'rate_limited') AS settled FROM l
