-- One row of rge_ fields per padded SIRET; first non-null value per field in file order.
WITH src AS (SELECT *, row_number() OVER () AS rn FROM certifications),
c AS (
  SELECT CASE WHEN length(siret) >= 14 THEN siret ELSE lpad(siret, 14, '0') END AS siret,
         nom_entreprise AS rge_company_name, adresse AS rge_address,
         CASE WHEN length(upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g'))) >= 5
              THEN upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g'))
              ELSE lpad(upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g')), 5, '0') END AS rge_postal_code,
         commune AS rge_city, latitude AS rge_latitude, longitude AS rge_longitude,
         telephone AS rge_phone, email AS rge_email, site_internet AS rge_website,
         code_qualification AS rge_code_qualification, nom_qualification AS rge_name_qualification,
         url_qualification AS rge_url_qualification, nom_certificat AS rge_certificate_name,
         domaine AS rge_domain, meta_domaine AS rge_meta_domain, organisme AS rge_organism,
         particulier AS rge_particulier, lien_date_debut AS rge_start_date, lien_date_fin AS rge_end_date,
         rn
  FROM src)
SELECT siret,
  first(rge_company_name ORDER BY rn) FILTER (WHERE rge_company_name IS NOT NULL) AS rge_company_name,
  first(rge_address ORDER BY rn) FILTER (WHERE rge_address IS NOT NULL) AS rge_address,
  first(rge_postal_code ORDER BY rn) FILTER (WHERE rge_postal_code IS NOT NULL) AS rge_postal_code,
  first(rge_city ORDER BY rn) FILTER (WHERE rge_city IS NOT NULL) AS rge_city,
  first(rge_latitude ORDER BY rn) FILTER (WHERE rge_latitude IS NOT NULL) AS rge_latitude,
  first(rge_longitude ORDER BY rn) FILTER (WHERE rge_longitude IS NOT NULL) AS rge_longitude,
  first(rge_phone ORDER BY rn) FILTER (WHERE rge_phone IS NOT NULL) AS rge_phone,
  first(rge_email ORDER BY rn) FILTER (WHERE rge_email IS NOT NULL) AS rge_email,
  first(rge_website ORDER BY rn) FILTER (WHERE rge_website IS NOT NULL) AS rge_website,
  first(rge_code_qualification ORDER BY rn) FILTER (WHERE rge_code_qualification IS NOT NULL) AS rge_code_qualification,
  first(rge_name_qualification ORDER BY rn) FILTER (WHERE rge_name_qualification IS NOT NULL) AS rge_name_qualification,
  first(rge_url_qualification ORDER BY rn) FILTER (WHERE rge_url_qualification IS NOT NULL) AS rge_url_qualification,
  first(rge_certificate_name ORDER BY rn) FILTER (WHERE rge_certificate_name IS NOT NULL) AS rge_certificate_name,
  first(rge_domain ORDER BY rn) FILTER (WHERE rge_domain IS NOT NULL) AS rge_domain,
  first(rge_meta_domain ORDER BY rn) FILTER (WHERE rge_meta_domain IS NOT NULL) AS rge_meta_domain,
  first(rge_organism ORDER BY rn) FILTER (WHERE rge_organism IS NOT NULL) AS rge_organism,
  first(rge_particulier ORDER BY rn) FILTER (WHERE rge_particulier IS NOT NULL) AS rge_particulier,
  first(rge_start_date ORDER BY rn) FILTER (WHERE rge_start_date IS NOT NULL) AS rge_start_date,
  first(rge_end_date ORDER BY rn) FILTER (WHERE rge_end_date IS NOT NULL) AS rge_end_date
FROM c GROUP BY siret
