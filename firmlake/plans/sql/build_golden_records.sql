-- Golden records: key universe, left joins of the four collapsed sources, survivorship, lookups.
WITH reg AS ({{prepare_registrations}}),
rge AS ({{prepare_certifications}}),
stk AS ({{prepare_stock}}),
pros AS ({{prepare_prospects}}),
naf AS ({{prepare_activity_codes}}),
postal AS ({{build_postal_reference}}),
universe AS (
  SELECT DISTINCT siret FROM (SELECT siret FROM reg UNION ALL SELECT siret FROM rge
                              UNION ALL SELECT siret FROM stk UNION ALL SELECT siret FROM pros)
  WHERE siret IS NOT NULL AND siret <> ''),
joined AS (
  SELECT universe.siret,
         reg.* EXCLUDE (siret, company_name, siren, industry_code, address, postal_code, city, registration_date),
         coalesce(reg.industry_code, stk.stock_industry_code, pros.pros_industry_code) AS industry_code,
         coalesce(reg.company_name, rge.rge_company_name, stk.stock_company_name, pros.pros_company_name) AS company_name,
         coalesce(reg.address, rge.rge_address, stk.stock_address, pros.pros_address) AS address,
         coalesce(reg.city, rge.rge_city, stk.stock_city, pros.pros_city) AS city,
         coalesce(reg.postal_code, stk.stock_postal_code, pros.pros_postal_code) AS postal_code,
         coalesce(reg.siren, stk.stock_siren, substr(universe.siret, 1, 9)) AS siren,
         coalesce(reg.registration_date, stk.stock_creation_date, pros.pros_creation_date) AS registration_date,
         rge.* EXCLUDE (siret), stk.* EXCLUDE (siret), pros.* EXCLUDE (siret),
         coalesce(pros.pros_staff_size, stk.stock_staff_size) AS staff_size_range,
         coalesce(pros.pros_company_type, stk.stock_company_type) AS company_type,
         coalesce(stk.stock_x_lambert_93, pros.pros_x_lambert_93) AS x_lambert_93,
         coalesce(stk.stock_y_lambert_93, pros.pros_y_lambert_93) AS y_lambert_93
  FROM universe
  LEFT JOIN reg ON reg.siret = universe.siret
  LEFT JOIN rge ON rge.siret = universe.siret
  LEFT JOIN stk ON stk.siret = universe.siret
  LEFT JOIN pros ON pros.siret = universe.siret)
SELECT j.siret, j.company_name, j.siren, j.nic, j.legal_form, j.industry_code, j.activity_sector,
       j.address, j.postal_code, coalesce(j.city, j.rge_city, postal.city_ref) AS city,
       j.department_code, j.department_name, j.region, j.registration_date, j.radiation_date,
       j.status, j.geolocation,
       j.rge_company_name, j.rge_address, j.rge_postal_code, j.rge_city, j.rge_latitude,
       j.rge_longitude, j.rge_phone, j.rge_email, j.rge_website, j.rge_code_qualification,
       j.rge_name_qualification, j.rge_url_qualification, j.rge_certificate_name, j.rge_domain,
       j.rge_meta_domain, j.rge_organism, j.rge_particulier, j.rge_start_date, j.rge_end_date,
       j.stock_siren, j.stock_industry_code, j.stock_staff_size, j.stock_postal_code, j.stock_city,
       j.stock_address, j.stock_x_lambert_93, j.stock_y_lambert_93, j.stock_company_name,
       j.stock_company_type, j.stock_creation_date,
       j.pros_company_name, j.pros_industry_code, j.pros_staff_size, j.pros_company_type,
       j.pros_address, j.pros_city, j.pros_postal_code, j.pros_creation_date, j.pros_x_lambert_93,
       j.pros_y_lambert_93,
       j.staff_size_range, j.company_type, j.x_lambert_93, j.y_lambert_93,
       naf.industry_description, naf.industry_group_65, naf.industry_sector_40,
       postal.city_ref, postal.department_ref, postal.lat_ref, postal.lon_ref
FROM joined j
LEFT JOIN naf ON naf.industry_code = j.industry_code
LEFT JOIN postal ON postal.postal_code = j.postal_code
