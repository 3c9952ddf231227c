-- Key batches of the lead list as of 2026-07-01, and further ones for the leads added since.
WITH f AS (SELECT * FROM establishments WHERE dateDernierTraitementEtablissement < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
m AS (WITH establishments AS (SELECT * FROM f) SELECT * FROM ({{merge_stock_update}})),
o AS (WITH establishments AS (SELECT * FROM m) SELECT * FROM ({{export_key_batches}})),
c AS ({{merge_stock_update}}),
n AS (WITH establishments AS (SELECT * FROM c) SELECT siret FROM ({{export_key_batches}}))
SELECT siret, batch_id, siret IN (SELECT siret FROM n) AS listed FROM o
UNION ALL
SELECT siret, CAST((row_number() OVER (ORDER BY siret) - 1) // 100000 + 1 + coalesce((SELECT max(batch_id) FROM o), 0) AS INTEGER), true
FROM n WHERE siret NOT IN (SELECT siret FROM o)
