-- Distinct activity descriptions of the labelled lead list.
SELECT DISTINCT industry_description FROM ({{label_leads}})
