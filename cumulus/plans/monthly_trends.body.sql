, pos AS (
    SELECT *, strftime(day, '%Y-%m') AS month_year,
           row_number() OVER (PARTITION BY state, country, lat, lon, strftime(day, '%Y-%m') ORDER BY day) AS x
    FROM panel
)
SELECT month_year, state, country, lat, lon, CAST(count(*) AS INTEGER) AS days,
       CASE WHEN count(*) >= 2 THEN
         CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE)
         / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) END AS trend
FROM pos GROUP BY month_year, state, country, lat, lon
