-- Quarantined rows and the establishment that their digits, or else their company, point to.
WITH k AS (
  SELECT 'registrations' AS source, denomination AS company_name,
         CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END || CASE WHEN length(nic) >= 5 THEN nic ELSE lpad(nic, 5, '0') END AS siret,
         nullif(regexp_replace(siren, '[^0-9]', '', 'g'), '') AS a, nullif(regexp_replace(nic, '[^0-9]', '', 'g'), '') AS b, 9 AS wide FROM registrations
  UNION ALL SELECT 'certifications', nom_entreprise, CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END,
         nullif(regexp_replace(siret, '[^0-9]', '', 'g'), ''), NULL, 14 FROM certifications),
r AS (SELECT *, CASE WHEN siret IS NULL THEN 'null_key' WHEN regexp_matches(siret, '[^0-9]') THEN 'non_digit' WHEN length(siret) <> 14 THEN 'wrong_length' END AS reason,
             CASE WHEN length(a) >= wide THEN a ELSE lpad(a, wide, '0') END AS first,
             CASE WHEN length(b) >= 5 THEN b ELSE lpad(b, 5, '0') END AS last FROM k),
s AS (SELECT siren, min(siret) AS siret FROM establishments GROUP BY siren HAVING count(DISTINCT siret) = 1)
SELECT source, r.siret, reason, company_name,
       CASE WHEN reason = 'null_key' THEN (SELECT s.siret FROM s WHERE s.siren = r.first)
            WHEN source = 'registrations' THEN (SELECT min(e.siret) FROM establishments e WHERE e.siret = r.first || r.last)
            ELSE (SELECT min(e.siret) FROM establishments e WHERE e.siret = r.first) END AS repaired_siret
FROM r WHERE reason IS NOT NULL
