-- One row per normalized postal code; places first, then departments, then routing, each in file order.
WITH a AS (SELECT 1 AS src, row_number() OVER () AS rn, code_postal AS code, nom_de_la_commune AS city_ref,
                  CAST(NULL AS VARCHAR) AS department_ref, latitude AS lat_ref, longitude AS lon_ref
           FROM postal_places),
b AS (SELECT 2 AS src, row_number() OVER () AS rn, Code_postal AS code, Nom_de_la_commune AS city_ref,
             Departement AS department_ref, CAST(NULL AS VARCHAR) AS lat_ref, CAST(NULL AS VARCHAR) AS lon_ref
      FROM postal_departments),
c AS (SELECT 3 AS src, row_number() OVER () AS rn, Code_postal AS code, Nom_de_la_commune AS city_ref,
             CAST(NULL AS VARCHAR) AS department_ref, CAST(NULL AS VARCHAR) AS lat_ref, CAST(NULL AS VARCHAR) AS lon_ref
      FROM postal_routing),
s AS (SELECT *, upper(regexp_replace(code, '[^0-9A-Za-z]', '', 'g')) AS n FROM (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c)),
p AS (SELECT *, CASE WHEN length(n) >= 5 THEN n ELSE lpad(n, 5, '0') END AS postal_code FROM s)
SELECT postal_code,
  first(city_ref ORDER BY src, rn) FILTER (WHERE city_ref IS NOT NULL) AS city_ref,
  first(department_ref ORDER BY src, rn) FILTER (WHERE department_ref IS NOT NULL) AS department_ref,
  first(lat_ref ORDER BY src, rn) FILTER (WHERE lat_ref IS NOT NULL) AS lat_ref,
  first(lon_ref ORDER BY src, rn) FILTER (WHERE lon_ref IS NOT NULL) AS lon_ref
FROM p WHERE postal_code IS NOT NULL AND postal_code <> ''
GROUP BY postal_code
