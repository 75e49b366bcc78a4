-- Continent of every valid coordinate pair of the global feed via its nearest usable place.
WITH pts AS (
    SELECT DISTINCT CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
    FROM case_reports
    WHERE regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND CAST(lat AS DOUBLE) BETWEEN -90 AND 90
      AND CAST(lon AS DOUBLE) BETWEEN -180 AND 180
),
compact AS (
    SELECT DISTINCT place_id, lat, lon, country_code
    FROM places
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND country_code IS NOT NULL
),
nearest AS (
    SELECT p.lat, p.lon,
           arg_min(c.country_code, ((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon), c.place_id)) AS code
    FROM pts p CROSS JOIN compact c
    GROUP BY p.lat, p.lon
)
SELECT p.lat, p.lon,
       CASE
         WHEN p.lat = 0 AND p.lon = 0 THEN 'International waters'
         WHEN n.code = 'VA' THEN 'Europa'
         WHEN n.code IN ('TL', 'SX') THEN 'Asia'
         ELSE CASE cc.continent_code
                WHEN 'AF' THEN 'Africa' WHEN 'AN' THEN 'Antartide' WHEN 'AS' THEN 'Asia'
                WHEN 'EU' THEN 'Europa' WHEN 'NA' THEN 'America' WHEN 'SA' THEN 'America'
                WHEN 'OC' THEN 'Oceania'
              END
       END AS continent
FROM pts p
LEFT JOIN nearest n ON n.lat = p.lat AND n.lon = p.lon
LEFT JOIN country_continents cc ON cc.country_code = n.code
