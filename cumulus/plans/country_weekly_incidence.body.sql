, placed AS (SELECT lat, lon, code AS country_code FROM nearest WHERE lat <> 0 OR lon <> 0),
inhabitants AS (
    SELECT country_code, CAST(sum(population) AS BIGINT) AS population
    FROM (SELECT DISTINCT place_id, country_code, population FROM places)
    GROUP BY country_code
),
weekly AS (
    SELECT country_code, printf('%04d-W%02d', isoyear(day), week(day)) AS week_year,
           min(day) AS datestart_week, CAST(sum(new_cases) AS BIGINT) AS new_cases
    FROM panel JOIN placed USING (lat, lon)
    GROUP BY ALL
)
SELECT w.country_code, coalesce(c.name, '') AS country_name, week_year, datestart_week, new_cases, population,
       CASE WHEN population > 0 THEN 100000.0 * new_cases / population END AS per_100k
FROM weekly w JOIN inhabitants USING (country_code) LEFT JOIN country_codes c ON c.code = w.country_code
