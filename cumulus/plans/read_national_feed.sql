-- The national feed's four used columns as text, header lines removed, copies kept.
SELECT area, report_time, recovered, swabs
FROM national_reports
WHERE NOT (area IS NOT DISTINCT FROM 'area'
           AND report_time IS NOT DISTINCT FROM 'report_time'
           AND recovered IS NOT DISTINCT FROM 'recovered'
           AND swabs IS NOT DISTINCT FROM 'swabs')
