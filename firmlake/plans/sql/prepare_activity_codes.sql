-- Activity lookup with normalized codes; one row per lookup row.
SELECT upper(regexp_replace(code_naf, '[^0-9A-Za-z]', '', 'g')) AS industry_code,
       intitule_naf AS industry_description,
       intitule_naf_65 AS industry_group_65,
       intitule_naf_40 AS industry_sector_40
FROM activity_codes
