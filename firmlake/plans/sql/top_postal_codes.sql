-- The 10 most frequent raw department-source postal codes after null tokens.
SELECT Code_postal, CAST(count(*) AS BIGINT) AS count FROM ({{scan_with_null_tokens}})
GROUP BY Code_postal ORDER BY count DESC, Code_postal ASC NULLS LAST LIMIT 10
