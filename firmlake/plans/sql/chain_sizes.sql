-- The 100 legal units with the most active establishments.
WITH c AS (SELECT siren, count(DISTINCT siret) AS n FROM establishments
           WHERE etatAdministratifEtablissement = 'A' GROUP BY siren ORDER BY n DESC, siren LIMIT 100)
SELECT c.siren, CAST(c.n AS BIGINT) AS active_establishments, u.denominationUniteLegale AS denomination
FROM c LEFT JOIN legal_units u ON u.siren = c.siren
