-- Normalized postal codes named by more than one town across the three sources.
WITH s AS (
  SELECT code_postal AS code, nom_de_la_commune AS name, 1 AS src FROM postal_places
  UNION ALL SELECT Code_postal, Nom_de_la_commune, 2 FROM postal_departments
  UNION ALL SELECT Code_postal, Nom_de_la_commune, 3 FROM postal_routing),
n AS (SELECT upper(regexp_replace(code, '[^0-9A-Za-z]', '', 'g')) AS c, name, src FROM s),
p AS (SELECT CASE WHEN length(c) >= 5 THEN c ELSE lpad(c, 5, '0') END AS postal_code, name, src FROM n)
SELECT postal_code, CAST(count(DISTINCT name) AS BIGINT) AS city_names, CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM p WHERE postal_code IS NOT NULL AND postal_code <> ''
GROUP BY postal_code HAVING count(DISTINCT name) >= 2
