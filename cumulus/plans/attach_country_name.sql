-- Usable places with their country's name, '' for an unknown code.
WITH compact AS (
    SELECT DISTINCT place_id, country_code
    FROM places
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND country_code IS NOT NULL
)
SELECT p.place_id, p.country_code, coalesce(c.name, '') AS country_name
FROM compact p LEFT JOIN country_codes c ON c.code = p.country_code
