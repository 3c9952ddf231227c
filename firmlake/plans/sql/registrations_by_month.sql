-- Registrations per month of a date written YYYY-MM-DD or DD/MM/YYYY.
WITH r AS ({{prepare_registrations}}),
s AS (SELECT regexp_replace(registration_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS d
      FROM r WHERE siret IS NOT NULL)
SELECT CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m')
            WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN strftime(try_strptime(d, '%d/%m/%Y'), '%Y-%m') END AS month,
       CAST(count(*) AS BIGINT) AS registrations
FROM s GROUP BY ALL
