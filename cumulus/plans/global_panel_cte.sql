-- Shared preamble: the prepared daily panel of the global feed, computed on a dense day grid.
WITH cells AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY state, country, lat, lon, day
                   ORDER BY received_at DESC NULLS LAST, confirmed DESC NULLS LAST) AS rn
        FROM case_reports
        WHERE NOT (state IS NOT DISTINCT FROM 'state' AND country IS NOT DISTINCT FROM 'country'
                   AND lat IS NOT DISTINCT FROM 'lat' AND lon IS NOT DISTINCT FROM 'lon'
                   AND day IS NOT DISTINCT FROM 'day' AND confirmed IS NOT DISTINCT FROM 'confirmed')
    ) WHERE rn = 1
),
clean AS (
    SELECT CASE WHEN regexp_full_match(replace(coalesce(state, ''), ',', ' '), '[A-Za-z\s&''()*|-]*')
                THEN replace(coalesce(state, ''), ',', ' ') ELSE '' END AS state,
           replace(coalesce(country, ''), ',', ' ') AS country,
           CAST(lat AS DOUBLE) AS lat,
           CAST(lon AS DOUBLE) AS lon,
           CAST(strptime(day, '%m/%d/%y') AS DATE) AS day,
           CASE WHEN regexp_full_match(confirmed, '-?[0-9]+') THEN TRY_CAST(confirmed AS BIGINT) END AS v,
           confirmed AS txt
    FROM cells
    WHERE regexp_full_match(replace(coalesce(country, ''), ',', ' '), '[A-Za-z\s&''()*|-]*')
      AND regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND CAST(lat AS DOUBLE) BETWEEN -90 AND 90
      AND CAST(lon AS DOUBLE) BETWEEN -180 AND 180
      AND regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
      AND try_strptime(day, '%m/%d/%y') IS NOT NULL
),
merged AS (
    SELECT state, country, lat, lon, day, max(v) AS v, arg_max(txt, (v IS NOT NULL, v, txt)) AS txt
    FROM clean GROUP BY ALL
),
span AS (SELECT min(day) AS first, max(day) AS last FROM clean),
kept AS (
    SELECT m.state, m.country, m.lat, m.lon
    FROM merged m, span
    WHERE m.day = span.first AND m.v IS NOT NULL
),
grid AS (
    SELECT k.*, CAST(unnest(generate_series(span.first, span.last, INTERVAL 1 DAY)) AS DATE) AS day
    FROM kept k, span
),
filled AS (
    SELECT g.*, m.v, m.txt,
           max(m.v) OVER (PARTITION BY g.state, g.country, g.lat, g.lon ORDER BY g.day
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS repaired
    FROM grid g LEFT JOIN merged m USING (state, country, lat, lon, day)
),
daily AS (
    SELECT *, repaired - coalesce(lag(repaired) OVER (PARTITION BY state, country, lat, lon ORDER BY day), 0) AS new_cases
    FROM filled
),
compact AS (
    SELECT DISTINCT place_id, lat, lon, country_code
    FROM places
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND country_code IS NOT NULL
),
pts AS (SELECT DISTINCT lat, lon FROM kept),
nearest AS (
    SELECT p.lat, p.lon,
           arg_min(c.country_code, ((p.lat - c.lat) * (p.lat - c.lat) + (p.lon - c.lon) * (p.lon - c.lon), c.place_id)) AS code
    FROM pts p CROSS JOIN compact c
    GROUP BY p.lat, p.lon
),
located AS (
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
),
panel AS (
    SELECT d.state, d.country, d.lat, d.lon, l.continent, d.day, d.new_cases
    FROM daily d JOIN located l ON l.lat = d.lat AND l.lon = d.lon
)
