, pos AS (SELECT *, row_number() OVER (PARTITION BY state, country, lat, lon ORDER BY day) AS x FROM panel),
tr AS (
    SELECT state, country, lat, lon, count(*) AS n,
           CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE)
           / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) AS trend
    FROM pos GROUP BY state, country, lat, lon
),
top AS (
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY trend DESC, country, state, lat, lon) AS rank, *
        FROM tr WHERE n >= 2
    ) WHERE rank <= 100
),
weekly AS (
    SELECT p.state, p.country, p.lat, p.lon, p.continent,
           printf('%04d-W%02d', isoyear(p.day), week(p.day)) AS week_year,
           min(p.day) AS start, sum(p.new_cases) AS total
    FROM panel p JOIN top t USING (state, country, lat, lon)
    GROUP BY ALL
)
SELECT continent, week_year, min(start) AS datestart_week,
       avg(total) AS mean_confirmed_cases, stddev_pop(total) AS dev_std_confirmed_cases,
       CAST(min(total) AS DOUBLE) AS min_confirmed_cases, CAST(max(total) AS DOUBLE) AS max_confirmed_cases
FROM weekly GROUP BY continent, week_year
