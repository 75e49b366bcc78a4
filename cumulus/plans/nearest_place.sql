-- Brute-force nearest usable place of every valid coordinate pair of the global feed.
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
scored AS (
    SELECT p.lat, p.lon, c.place_id, c.country_code,
           (p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon) AS d2
    FROM pts p CROSS JOIN compact c
)
SELECT lat, lon,
       arg_min(place_id, (d2, place_id)) AS place_id,
       arg_min(country_code, (d2, place_id)) AS country_code,
       sqrt(min(d2)) AS distance
FROM scored
GROUP BY lat, lon
