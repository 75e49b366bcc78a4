, pos AS (
    SELECT *, strftime(day, '%Y-%m') AS month_year,
           row_number() OVER (PARTITION BY state, country, lat, lon, strftime(day, '%Y-%m') ORDER BY day) AS x
    FROM panel
),
mt AS (
    SELECT month_year, state, country, lat, lon, count(*) AS n,
           CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE)
           / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) AS trend
    FROM pos GROUP BY month_year, state, country, lat, lon
),
ranked AS (
    SELECT row_number() OVER (PARTITION BY month_year ORDER BY trend DESC, country, state, lat, lon) AS rank, *
    FROM mt WHERE n >= 2
)
SELECT month_year, CAST(rank AS INTEGER) AS rank, state, country, lat, lon, trend
FROM ranked WHERE rank <= 50
