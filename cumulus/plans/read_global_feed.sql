-- The latest delivery of every location-day cell of the global feed, header lines dropped.
SELECT state, country, lat, lon, day, confirmed, received_at
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY state, country, lat, lon, day
               ORDER BY received_at DESC NULLS LAST, confirmed DESC NULLS LAST) AS rn
    FROM case_reports
    WHERE NOT (state IS NOT DISTINCT FROM 'state' AND country IS NOT DISTINCT FROM 'country'
               AND lat IS NOT DISTINCT FROM 'lat' AND lon IS NOT DISTINCT FROM 'lon'
               AND day IS NOT DISTINCT FROM 'day' AND confirmed IS NOT DISTINCT FROM 'confirmed')
) WHERE rn = 1
