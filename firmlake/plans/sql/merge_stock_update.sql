-- Current establishment table: per siret the row with the latest processing stamp, later file row on ties.
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments),
r AS (SELECT *, row_number() OVER (PARTITION BY siret ORDER BY dateDernierTraitementEtablissement DESC, rn DESC) AS k FROM e)
SELECT * EXCLUDE (rn, k) FROM r WHERE k = 1
