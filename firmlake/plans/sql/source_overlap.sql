-- Keys of the key universe per combination of sources holding them.
WITH reg AS ({{prepare_registrations}}), rge AS ({{prepare_certifications}}),
stk AS ({{prepare_stock}}), pros AS ({{prepare_prospects}}),
u AS (SELECT DISTINCT siret FROM (SELECT siret FROM reg UNION ALL SELECT siret FROM rge
                                  UNION ALL SELECT siret FROM stk UNION ALL SELECT siret FROM pros)
      WHERE siret IS NOT NULL AND siret <> '')
SELECT EXISTS (SELECT 1 FROM reg WHERE reg.siret = u.siret) AS in_registrations,
       EXISTS (SELECT 1 FROM rge WHERE rge.siret = u.siret) AS in_certifications,
       EXISTS (SELECT 1 FROM stk WHERE stk.siret = u.siret) AS in_stock,
       EXISTS (SELECT 1 FROM pros WHERE pros.siret = u.siret) AS in_prospects,
       CAST(count(*) AS BIGINT) AS keys
FROM u GROUP BY ALL
