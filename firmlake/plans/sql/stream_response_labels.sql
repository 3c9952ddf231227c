-- Responses and distinct keys per response label over the whole log.
SELECT label, CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT key) AS BIGINT) AS keys
FROM ({{response_labels}}) GROUP BY label
