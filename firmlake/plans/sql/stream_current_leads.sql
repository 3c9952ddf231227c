-- Lead list over the current establishment table.
WITH m AS ({{merge_stock_update}})
SELECT * FROM (WITH establishments AS (SELECT * FROM m) SELECT * FROM ({{build_leads}}))
