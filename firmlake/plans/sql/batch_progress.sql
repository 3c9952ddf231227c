-- Per export batch: keys, settled keys and state.
WITH b AS ({{export_key_batches}}), l AS ({{response_labels}}),
d AS (SELECT DISTINCT key FROM l WHERE settled),
p AS (SELECT b.batch_id, count(*) AS total, count(d.key) AS processed FROM b LEFT JOIN d ON d.key = b.siret GROUP BY b.batch_id)
SELECT batch_id, CAST(total AS BIGINT) AS total, CAST(processed AS BIGINT) AS processed,
       CASE WHEN processed = 0 THEN 'new' WHEN processed = total THEN 'finished' ELSE 'partial' END AS state
FROM p
