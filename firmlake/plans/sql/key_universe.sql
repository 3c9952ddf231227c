-- Every establishment key of the four prepared sources, once.
SELECT DISTINCT siret FROM (
  SELECT siret FROM ({{prepare_registrations}})
  UNION ALL SELECT siret FROM ({{prepare_certifications}})
  UNION ALL SELECT siret FROM ({{prepare_stock}})
  UNION ALL SELECT siret FROM ({{prepare_prospects}})
) WHERE siret IS NOT NULL AND siret <> ''
