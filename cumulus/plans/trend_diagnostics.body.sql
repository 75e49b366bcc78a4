, pos AS (SELECT *, row_number() OVER (PARTITION BY state, country, lat, lon ORDER BY day) AS x FROM panel),
sums AS (
    SELECT state, country, lat, lon, count(*) AS n,
           CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(x) AS DOUBLE) AS nsxx,
           CAST(count(*) * sum(CAST(new_cases AS HUGEINT) * new_cases) - sum(CAST(new_cases AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE) AS nsyy,
           CAST(count(*) * sum(x * CAST(new_cases AS HUGEINT)) - sum(CAST(x AS HUGEINT)) * sum(CAST(new_cases AS HUGEINT)) AS DOUBLE) AS nsxy,
           avg(x) AS mx, avg(new_cases) AS my
    FROM pos GROUP BY state, country, lat, lon
),
fit AS (
    SELECT *, CASE WHEN n >= 2 THEN nsxy / nsxx END AS slope,
           (nsyy - nsxy * nsxy / nsxx) / n AS rss, nsxx / n AS sxx
    FROM sums
)
SELECT state, country, lat, lon, CAST(n AS INTEGER) AS n, slope,
       CASE WHEN n >= 2 THEN my - slope * mx END AS intercept,
       CASE WHEN n < 2 THEN NULL WHEN nsyy = 0 THEN 1.0 ELSE nsxy * nsxy / (nsxx * nsyy) END AS r2,
       CASE WHEN n > 2 THEN (rss / (n - 2)) / sxx END AS slope_variance,
       CASE WHEN n > 2 THEN (rss / (n - 2)) / n + mx * mx * (rss / (n - 2)) / sxx END AS intercept_variance,
       CASE WHEN n >= 2 THEN printf('%.2f n + %.2f', round(slope, 2) + 0.0, round(my - slope * mx, 2) + 0.0) END AS label
FROM fit
