-- Registration and certification rows whose key cannot be a valid SIRET.
WITH k AS (
  SELECT 'registrations' AS source,
         CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END
         || CASE WHEN length(nic) >= 5 THEN nic ELSE lpad(nic, 5, '0') END AS siret FROM registrations
  UNION ALL SELECT 'certifications', CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END FROM certifications),
r AS (SELECT source, siret,
             CASE WHEN siret IS NULL THEN 'null_key'
                  WHEN regexp_matches(siret, '[^0-9]') THEN 'non_digit'
                  WHEN length(siret) <> 14 THEN 'wrong_length' END AS reason FROM k)
SELECT source, siret, reason FROM r WHERE reason IS NOT NULL
