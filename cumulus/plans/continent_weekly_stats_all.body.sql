, weekly AS (
    SELECT state, country, lat, lon, continent,
           printf('%04d-W%02d', isoyear(day), week(day)) AS week_year,
           min(day) AS start, sum(new_cases) AS total
    FROM panel GROUP BY ALL
)
SELECT continent, week_year, min(start) AS datestart_week, count(*) AS locations,
       avg(total) AS mean_confirmed_cases, stddev_pop(total) AS dev_std_confirmed_cases,
       CAST(min(total) AS DOUBLE) AS min_confirmed_cases, CAST(max(total) AS DOUBLE) AS max_confirmed_cases
FROM weekly GROUP BY continent, week_year
