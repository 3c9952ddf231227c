-- Establishments per diffusion flag and administrative state.
SELECT statutDiffusionEtablissement, etatAdministratifEtablissement,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT siret) AS BIGINT) AS distinct_sirets
FROM establishments GROUP BY ALL
