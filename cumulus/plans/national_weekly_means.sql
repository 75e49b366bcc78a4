-- Weekly national means per area and ISO week over the days present.
WITH valid AS (
    SELECT area,
           TRY_CAST(substr(report_time, 1, 19) AS TIMESTAMP) AS ts,
           CAST(recovered AS BIGINT) AS healed_total,
           CAST(swabs AS BIGINT) AS swabs_total
    FROM national_reports
    WHERE report_time <> 'report_time'
      AND regexp_full_match(report_time,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      AND TRY_CAST(substr(report_time, 1, 19) AS TIMESTAMP) IS NOT NULL
      AND regexp_full_match(recovered, '-?[0-9]+')
      AND regexp_full_match(swabs, '-?[0-9]+')
),
ranked AS (
    SELECT *, CAST(ts AS DATE) AS day,
           row_number() OVER (PARTITION BY area, CAST(ts AS DATE)
                              ORDER BY ts DESC, swabs_total DESC, healed_total DESC) AS rn
    FROM valid
),
daily AS (
    SELECT area, day,
           healed_total - coalesce(lag(healed_total) OVER w, 0) AS healed,
           swabs_total - coalesce(lag(swabs_total) OVER w, 0) AS swabs
    FROM ranked
    WHERE rn = 1
    WINDOW w AS (PARTITION BY area ORDER BY day)
)
SELECT area,
       printf('%04d-W%02d', isoyear(day), week(day)) AS week_year,
       min(day) AS datestart_week,
       avg(healed) AS mean_healed,
       avg(swabs) AS mean_swabs
FROM daily
GROUP BY area, printf('%04d-W%02d', isoyear(day), week(day))
