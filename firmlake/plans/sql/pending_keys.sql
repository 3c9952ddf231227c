-- Exported keys without any settled response.
WITH b AS ({{export_key_batches}}), l AS ({{response_labels}})
SELECT siret, batch_id FROM b WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.settled AND l.key = b.siret)
