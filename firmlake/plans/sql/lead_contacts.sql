-- Every distinct phone number, e-mail address, website and officer of the leads.
WITH p AS ({{prepare_prospects}}),
c AS (SELECT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret,
             unnest(['phone', 'email', 'website']) AS channel, unnest([telephone, email, site_internet]) AS value FROM certifications),
h AS (SELECT queried_siret AS siret, unnest(CAST(dirigeants AS JSON[])) AS person FROM ({{enrich_responses}})
      WHERE api_status = 'success' AND siren = substr(queried_siret, 1, 9) AND json_type(dirigeants) = 'ARRAY'),
o AS (SELECT siret, 'officer' AS channel,
             concat_ws(' ', nullif(regexp_replace(json_extract_string(person, '$.prenoms'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
                       nullif(regexp_replace(json_extract_string(person, '$.nom'), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS value
      FROM h WHERE json_type(person) = 'OBJECT'),
a AS (SELECT siret, channel, regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS value FROM c UNION SELECT * FROM o)
SELECT p.siret, p.pros_company_name AS company_name, a.channel, a.value FROM p JOIN a USING (siret) WHERE a.value <> ''
