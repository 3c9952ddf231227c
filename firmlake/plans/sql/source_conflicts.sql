-- Fields for which the prepared sources give one establishment different values; case and white space do not count.
WITH k AS ({{key_universe}}), r AS ({{prepare_registrations}}), c AS ({{prepare_certifications}}),
s AS ({{prepare_stock}}), p AS ({{prepare_prospects}}),
v AS (
  SELECT siret, 'company_name' AS field, r.company_name AS registration, rge_company_name AS certification, stock_company_name AS stock, pros_company_name AS prospect FROM k
  LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret) LEFT JOIN p USING (siret)
  UNION ALL
  SELECT siret, 'address' AS field, r.address AS registration, rge_address AS certification, stock_address AS stock, pros_address AS prospect FROM k
  LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret) LEFT JOIN p USING (siret)
  UNION ALL
  SELECT siret, 'city' AS field, r.city AS registration, rge_city AS certification, stock_city AS stock, pros_city AS prospect FROM k
  LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret) LEFT JOIN p USING (siret)
  UNION ALL
  SELECT siret, 'postal_code' AS field, r.postal_code AS registration, rge_postal_code AS certification, stock_postal_code AS stock, pros_postal_code AS prospect FROM k
  LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret) LEFT JOIN p USING (siret)
  UNION ALL
  SELECT siret, 'industry_code' AS field, r.industry_code AS registration, NULL AS certification, stock_industry_code AS stock, pros_industry_code AS prospect FROM k
  LEFT JOIN r USING (siret) LEFT JOIN c USING (siret) LEFT JOIN s USING (siret) LEFT JOIN p USING (siret)),
n AS (SELECT *, list_transform([registration, certification, stock, prospect],
                               lambda x: upper(trim(regexp_replace(x, '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')))) AS compared FROM v)
SELECT siret, field, registration, certification, stock, prospect FROM n
WHERE len(list_distinct(list_filter(compared, lambda x: x <> '' AND NOT (field = 'postal_code' AND x IN ('00000', '000ND'))))) > 1
