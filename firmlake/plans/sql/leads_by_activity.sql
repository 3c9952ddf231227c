-- Labelled leads per activity code and description.
SELECT industry_code, industry_description, CAST(count(*) AS BIGINT) AS leads FROM ({{label_leads}}) GROUP BY ALL
