SELECT state, country, lat, lon, day,
       txt AS raw_value,
       repaired,
       CASE WHEN v IS NULL THEN 'filled' ELSE 'raised' END AS reason
FROM filled
WHERE v IS NULL OR v < repaired
