-- Probe attempts per endpoint and reason, error details cut off.
SELECT name,
       CASE WHEN starts_with(reason, 'request_error') THEN 'request_error'
            WHEN starts_with(reason, 'json_error') THEN 'json_error' ELSE reason END AS reason,
       CAST(count(*) AS BIGINT) AS attempts
FROM ({{endpoint_attempt_verdicts}}) GROUP BY ALL
