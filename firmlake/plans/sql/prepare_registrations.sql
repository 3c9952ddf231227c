-- One row per composed SIRET; each field takes its first non-null value in file order.
WITH src AS (SELECT *, row_number() OVER () AS rn FROM registrations),
c AS (
  SELECT CASE WHEN length(siren) >= 9 THEN siren ELSE lpad(siren, 9, '0') END AS siren,
         CASE WHEN length(nic) >= 5 THEN nic ELSE lpad(nic, 5, '0') END AS nic,
         denomination AS company_name, forme_juridique AS legal_form,
         upper(regexp_replace(code_ape, '[^0-9A-Za-z]', '', 'g')) AS industry_code,
         secteur_activite AS activity_sector, adresse AS address,
         CASE WHEN length(upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g'))) >= 5
              THEN upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g'))
              ELSE lpad(upper(regexp_replace(code_postal, '[^0-9A-Za-z]', '', 'g')), 5, '0') END AS postal_code,
         ville AS city, num_departement AS department_code, nom_departement AS department_name,
         region, date_immatriculation AS registration_date, date_radiation AS radiation_date,
         statut AS status, geolocalisation AS geolocation, rn
  FROM src),
k AS (SELECT siren || nic AS siret, * FROM c)
SELECT siret,
  first(company_name ORDER BY rn) FILTER (WHERE company_name IS NOT NULL) AS company_name,
  first(siren ORDER BY rn) FILTER (WHERE siren IS NOT NULL) AS siren,
  first(nic ORDER BY rn) FILTER (WHERE nic IS NOT NULL) AS nic,
  first(legal_form ORDER BY rn) FILTER (WHERE legal_form IS NOT NULL) AS legal_form,
  first(industry_code ORDER BY rn) FILTER (WHERE industry_code IS NOT NULL) AS industry_code,
  first(activity_sector ORDER BY rn) FILTER (WHERE activity_sector IS NOT NULL) AS activity_sector,
  first(address ORDER BY rn) FILTER (WHERE address IS NOT NULL) AS address,
  first(postal_code ORDER BY rn) FILTER (WHERE postal_code IS NOT NULL) AS postal_code,
  first(city ORDER BY rn) FILTER (WHERE city IS NOT NULL) AS city,
  first(department_code ORDER BY rn) FILTER (WHERE department_code IS NOT NULL) AS department_code,
  first(department_name ORDER BY rn) FILTER (WHERE department_name IS NOT NULL) AS department_name,
  first(region ORDER BY rn) FILTER (WHERE region IS NOT NULL) AS region,
  first(registration_date ORDER BY rn) FILTER (WHERE registration_date IS NOT NULL) AS registration_date,
  first(radiation_date ORDER BY rn) FILTER (WHERE radiation_date IS NOT NULL) AS radiation_date,
  first(status ORDER BY rn) FILTER (WHERE status IS NOT NULL) AS status,
  first(geolocation ORDER BY rn) FILTER (WHERE geolocation IS NOT NULL) AS geolocation
FROM k GROUP BY siret
