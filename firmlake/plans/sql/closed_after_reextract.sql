-- Establishments active in an earlier extract row and closed in their latest one.
WITH e AS (SELECT *, row_number() OVER () AS rn FROM establishments)
SELECT siret,
       min(dateDernierTraitementEtablissement) FILTER (WHERE etatAdministratifEtablissement = 'A') AS first_active_at,
       max(dateDernierTraitementEtablissement) AS closed_at
FROM e GROUP BY siret
HAVING first(etatAdministratifEtablissement ORDER BY dateDernierTraitementEtablissement DESC, rn DESC) = 'F'
   AND count(*) FILTER (WHERE etatAdministratifEtablissement = 'A') > 0
