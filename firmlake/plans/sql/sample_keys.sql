-- The 25 smallest distinct 14-digit lead keys, digits only and unpadded.
WITH l AS ({{build_leads}})
SELECT DISTINCT regexp_replace(siret, '[^0-9]', '', 'g') AS siret FROM l
WHERE length(regexp_replace(siret, '[^0-9]', '', 'g')) = 14
ORDER BY siret LIMIT 25
