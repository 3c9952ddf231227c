-- Per golden column, the sirets whose set of values differs between the editions of 2026-07-01 and of today.
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments),
a AS (SELECT * EXCLUDE (rn) FROM (SELECT * FROM e WHERE dateDernierTraitementEtablissement < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY siret ORDER BY dateDernierTraitementEtablissement DESC, rn DESC) = 1) ORDER BY rn),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT * FROM e
      QUALIFY row_number() OVER (PARTITION BY siret ORDER BY dateDernierTraitementEtablissement DESC, rn DESC) = 1) ORDER BY rn),
o AS (WITH establishments AS (SELECT * FROM a) SELECT *, siret AS of FROM ({{build_golden_records}})),
n AS (WITH establishments AS (SELECT * FROM b) SELECT *, siret AS of FROM ({{build_golden_records}})),
ou AS (SELECT of, name, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS v
       FROM o UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (of)))) GROUP BY of, name),
nu AS (SELECT of, name, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS v
       FROM n UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (of)))) GROUP BY of, name)
SELECT coalesce(ou.name, nu.name) AS "column", count(*) FILTER (WHERE ou.v IS NULL AND nu.v IS NOT NULL) AS filled,
       count(*) FILTER (WHERE ou.v IS NOT NULL AND nu.v IS NULL) AS emptied, count(*) FILTER (WHERE ou.v <> nu.v) AS changed
FROM ou FULL JOIN nu ON ou.of = nu.of AND ou.name = nu.name GROUP BY ALL
