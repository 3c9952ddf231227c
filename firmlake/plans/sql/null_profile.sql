-- The 20 golden-record columns with the highest NULL share, rounded half-up to 2 decimals.
WITH golden AS ({{build_golden_records}}),
long AS (SELECT * FROM golden UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*)))),
nc AS (SELECT "column", CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_count FROM long GROUP BY "column"),
n AS (SELECT count(*) AS n FROM golden)
SELECT "column", null_count,
       CASE WHEN n > 0 THEN CAST(((20000 * null_count + n) // (2 * n)) AS DOUBLE) / 100 END AS null_pct
FROM nc, n
ORDER BY null_pct DESC NULLS LAST, null_count DESC, "column"
LIMIT 20
