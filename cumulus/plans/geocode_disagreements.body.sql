, placed AS (SELECT lat, lon, code AS placed_code FROM nearest WHERE lat <> 0 OR lon <> 0),
continents AS (
    SELECT c.code,
           CASE WHEN c.code = 'VA' THEN 'Europa' WHEN c.code IN ('TL', 'SX') THEN 'Asia'
                ELSE CASE cc.continent_code
                       WHEN 'AF' THEN 'Africa' WHEN 'AN' THEN 'Antartide' WHEN 'AS' THEN 'Asia'
                       WHEN 'EU' THEN 'Europa' WHEN 'NA' THEN 'America' WHEN 'SA' THEN 'America'
                       WHEN 'OC' THEN 'Oceania' END
           END AS continent
    FROM country_codes c LEFT JOIN country_continents cc ON cc.country_code = c.code
),
totals AS (
    SELECT state, country, lat, lon, CAST(sum(new_cases) AS BIGINT) AS new_cases
    FROM panel GROUP BY state, country, lat, lon
),
judged AS (
    SELECT t.*, p.placed_code, min(c.code) AS named_code, bool_or(c.code = p.placed_code) AS agrees
    FROM totals t JOIN placed p USING (lat, lon) JOIN country_codes c ON replace(c.name, ',', ' ') = t.country
    GROUP BY ALL
)
SELECT state, country, lat, lon, named_code, placed_code, n.continent AS named_continent, p.continent AS placed_continent,
       n.continent IS DISTINCT FROM p.continent AS continent_differs, new_cases
FROM judged JOIN continents n ON n.code = named_code LEFT JOIN continents p ON p.code = placed_code
WHERE NOT agrees
