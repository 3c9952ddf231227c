-- The department postal source with 2A001, [ND], NA and empty text read as NULL.
SELECT CASE WHEN Code_postal IN ('2A001', '[ND]', 'NA', '') THEN NULL ELSE Code_postal END AS Code_postal,
       CASE WHEN Nom_de_la_commune IN ('2A001', '[ND]', 'NA', '') THEN NULL ELSE Nom_de_la_commune END AS Nom_de_la_commune,
       CASE WHEN Departement IN ('2A001', '[ND]', 'NA', '') THEN NULL ELSE Departement END AS Departement
FROM postal_departments
