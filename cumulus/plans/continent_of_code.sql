-- Country code to the application's continent label, with the fixed overrides.
SELECT c.code, c.name,
       CASE
         WHEN c.code = 'VA' THEN 'Europa'
         WHEN c.code IN ('TL', 'SX') THEN 'Asia'
         ELSE CASE cc.continent_code
                WHEN 'AF' THEN 'Africa' WHEN 'AN' THEN 'Antartide' WHEN 'AS' THEN 'Asia'
                WHEN 'EU' THEN 'Europa' WHEN 'NA' THEN 'America' WHEN 'SA' THEN 'America'
                WHEN 'OC' THEN 'Oceania'
              END
       END AS continent
FROM country_codes c
LEFT JOIN country_continents cc ON cc.country_code = c.code
