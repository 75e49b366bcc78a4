-- Usable gazetteer places, one per place id.
SELECT DISTINCT place_id, name AS city, lat, lon, country_code
FROM places
WHERE lat IS NOT NULL AND lon IS NOT NULL AND country_code IS NOT NULL
