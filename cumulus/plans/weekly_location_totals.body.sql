SELECT state, country, lat, lon, continent,
       printf('%04d-W%02d', isoyear(day), week(day)) AS week_year,
       min(day) AS datestart_week,
       CAST(count(*) AS INTEGER) AS days,
       sum(new_cases) AS weekly_total
FROM panel
GROUP BY state, country, lat, lon, continent, printf('%04d-W%02d', isoyear(day), week(day))
