SELECT state, country, lat, lon, max(day) AS last_day, arg_max(new_cases, day) AS last_value,
       max(new_cases) AS max_value, sum(new_cases) AS total
FROM panel GROUP BY state, country, lat, lon
