-- The 100 legal units with the most leads (lead-list rows), with their share of all leads.
WITH e AS (SELECT siren, count(*) AS n FROM establishments
           WHERE statutDiffusionEtablissement = 'O' AND etatAdministratifEtablissement = 'A' GROUP BY siren),
u AS (SELECT siren, count(*) AS m, min(denominationUniteLegale) AS denomination FROM legal_units
      WHERE statutDiffusionUniteLegale = 'O' AND etatAdministratifUniteLegale = 'A' GROUP BY siren),
p AS (SELECT e.siren, u.denomination, e.n * u.m AS leads FROM e JOIN u ON e.siren = u.siren)
SELECT siren, denomination, CAST(leads AS BIGINT) AS leads,
       leads / (SELECT sum(leads) FROM p) AS share_of_leads
FROM p ORDER BY leads DESC, siren LIMIT 100
