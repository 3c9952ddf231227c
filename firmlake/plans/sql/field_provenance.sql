-- Per survived field, the source whose value each key took.
WITH reg AS ({{prepare_registrations}}), rge AS ({{prepare_certifications}}),
stk AS ({{prepare_stock}}), pros AS ({{prepare_prospects}}),
u AS (SELECT DISTINCT siret FROM (SELECT siret FROM reg UNION ALL SELECT siret FROM rge
                                  UNION ALL SELECT siret FROM stk UNION ALL SELECT siret FROM pros)
      WHERE siret IS NOT NULL AND siret <> ''),
j AS (SELECT u.siret AS key, reg.industry_code AS r_industry_code, reg.company_name AS r_company_name,
             reg.address AS r_address, reg.city AS r_city, reg.postal_code AS r_postal_code,
             reg.siren AS r_siren, reg.registration_date AS r_registration_date,
             rge.* EXCLUDE (siret), stk.* EXCLUDE (siret), pros.* EXCLUDE (siret)
      FROM u LEFT JOIN reg ON reg.siret = u.siret LEFT JOIN rge ON rge.siret = u.siret
             LEFT JOIN stk ON stk.siret = u.siret LEFT JOIN pros ON pros.siret = u.siret),
f AS (
  SELECT 'industry_code' AS field, CASE WHEN r_industry_code IS NOT NULL THEN 'registration' WHEN stock_industry_code IS NOT NULL THEN 'stock' WHEN pros_industry_code IS NOT NULL THEN 'prospect' ELSE 'none' END AS source FROM j
  UNION ALL SELECT 'company_name', CASE WHEN r_company_name IS NOT NULL THEN 'registration' WHEN rge_company_name IS NOT NULL THEN 'certification' WHEN stock_company_name IS NOT NULL THEN 'stock' WHEN pros_company_name IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'address', CASE WHEN r_address IS NOT NULL THEN 'registration' WHEN rge_address IS NOT NULL THEN 'certification' WHEN stock_address IS NOT NULL THEN 'stock' WHEN pros_address IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'city', CASE WHEN r_city IS NOT NULL THEN 'registration' WHEN rge_city IS NOT NULL THEN 'certification' WHEN stock_city IS NOT NULL THEN 'stock' WHEN pros_city IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'postal_code', CASE WHEN r_postal_code IS NOT NULL THEN 'registration' WHEN stock_postal_code IS NOT NULL THEN 'stock' WHEN pros_postal_code IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'siren', CASE WHEN r_siren IS NOT NULL THEN 'registration' WHEN stock_siren IS NOT NULL THEN 'stock' ELSE 'key' END FROM j
  UNION ALL SELECT 'registration_date', CASE WHEN r_registration_date IS NOT NULL THEN 'registration' WHEN stock_creation_date IS NOT NULL THEN 'stock' WHEN pros_creation_date IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'staff_size_range', CASE WHEN pros_staff_size IS NOT NULL THEN 'prospect' WHEN stock_staff_size IS NOT NULL THEN 'stock' ELSE 'none' END FROM j
  UNION ALL SELECT 'company_type', CASE WHEN pros_company_type IS NOT NULL THEN 'prospect' WHEN stock_company_type IS NOT NULL THEN 'stock' ELSE 'none' END FROM j
  UNION ALL SELECT 'x_lambert_93', CASE WHEN stock_x_lambert_93 IS NOT NULL THEN 'stock' WHEN pros_x_lambert_93 IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j
  UNION ALL SELECT 'y_lambert_93', CASE WHEN stock_y_lambert_93 IS NOT NULL THEN 'stock' WHEN pros_y_lambert_93 IS NOT NULL THEN 'prospect' ELSE 'none' END FROM j)
SELECT field, source, CAST(count(*) AS BIGINT) AS rows FROM f GROUP BY field, source
