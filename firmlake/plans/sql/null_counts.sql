-- NULL count of every golden-record column.
WITH golden AS ({{build_golden_records}}),
long AS (SELECT * FROM golden UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))))
SELECT "column", CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count
FROM long GROUP BY "column"
