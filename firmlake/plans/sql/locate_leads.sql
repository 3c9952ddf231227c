-- Leads on the map: their Lambert-93 position in degrees, else the place of their postal code.
-- 0.7256077650532670 and 11754255.426096 are the projection's exponent and cone length, 0.0818191910428158 the ellipsoid's eccentricity.
WITH p AS ({{prepare_prospects}}),
r AS ({{build_postal_reference}}),
q AS (SELECT siret, pros_postal_code, TRY_CAST(pros_x_lambert_93 AS DOUBLE) AS x, TRY_CAST(pros_y_lambert_93 AS DOUBLE) AS y FROM p),
g AS (SELECT *, x BETWEEN 0 AND 1300000 AND y BETWEEN 6000000 AND 7200000 AS inside, x - 700000 AS dx, 12655612.049876 - y AS dy FROM q),
i AS (SELECT *, CASE WHEN inside THEN -ln(sqrt(dx * dx + dy * dy) / 11754255.426096) / 0.7256077650532670 END AS u, 0.0818191910428158 AS e FROM g),
s AS (SELECT *, tanh(u) AS s0, tanh(u + e * atanh(e * s0)) AS s1, tanh(u + e * atanh(e * s1)) AS s2, tanh(u + e * atanh(e * s2)) AS s3,
             tanh(u + e * atanh(e * s3)) AS s4, tanh(u + e * atanh(e * s4)) AS s5, tanh(u + e * atanh(e * s5)) AS s6 FROM i),
t AS (SELECT postal_code, regexp_replace(lat_ref, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS a,
             regexp_replace(lon_ref, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS b FROM r WHERE postal_code NOT IN ('00000', '000ND')),
c AS (SELECT postal_code, CAST(a AS DOUBLE) AS lat, CAST(b AS DOUBLE) AS lon FROM t
      WHERE regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
k AS (SELECT * FROM c WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT siret, CASE WHEN inside THEN degrees(asin(s6)) ELSE k.lat END AS latitude,
       CASE WHEN inside THEN degrees(atan2(dx, dy) / 0.7256077650532670) + 3 ELSE k.lon END AS longitude,
       CASE WHEN inside THEN 'position' WHEN k.lat IS NOT NULL THEN 'postal_code' END AS located_by
FROM s LEFT JOIN k ON k.postal_code = s.pros_postal_code
