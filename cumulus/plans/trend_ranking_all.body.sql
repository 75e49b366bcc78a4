, pos AS (SELECT *, row_number() OVER (PARTITION BY state, country, lat, lon ORDER BY day) AS x FROM panel),
tr AS (
    SELECT state, country, lat, lon, any_value(continent) AS continent, count(*) AS n,
           CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE)
           / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) AS trend
    FROM pos GROUP BY state, country, lat, lon
)
SELECT row_number() OVER (ORDER BY trend DESC, country, state, lat, lon) AS rank,
       state, country, lat, lon, continent, trend, CAST(n AS INTEGER) AS days
FROM tr WHERE n >= 2
