, pos AS (SELECT *, row_number() OVER (PARTITION BY state, country, lat, lon ORDER BY day) AS x FROM panel),
tr AS (
    SELECT state, country, lat, lon, count(*) AS n,
           CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE)
           / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) AS trend
    FROM pos GROUP BY state, country, lat, lon
),
ranked AS (
    SELECT row_number() OVER (ORDER BY trend DESC, country, state, lat, lon) AS rank, *
    FROM tr WHERE n >= 2
)
SELECT CAST(r.rank AS INTEGER) AS rank, p.state, p.country, p.lat, p.lon, p.continent, p.day, p.new_cases
FROM panel p JOIN ranked r USING (state, country, lat, lon)
WHERE r.rank <= 100
