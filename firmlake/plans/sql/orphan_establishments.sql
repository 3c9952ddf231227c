-- Establishment parent keys with no legal unit.
SELECT e.siren, CAST(count(*) AS BIGINT) AS establishment_rows, CAST(count(DISTINCT e.siret) AS BIGINT) AS distinct_sirets
FROM establishments e
WHERE NOT EXISTS (SELECT 1 FROM legal_units u WHERE u.siren = e.siren)
GROUP BY e.siren
