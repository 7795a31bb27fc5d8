WITH actual AS (
    SELECT * FROM {{backfill_hourly_stats}}
    WHERE hour_bucket BETWEEN (SELECT min(hour_bucket) FROM stored_hourly_stats)
                          AND (SELECT max(hour_bucket) FROM stored_hourly_stats)
)
SELECT hour_bucket, domain,
       CASE WHEN s.domain IS NULL THEN 'missing' WHEN a.domain IS NULL THEN 'orphan' ELSE 'stale' END AS status,
       s.page_count AS stored_count, coalesce(a.page_count, 0) AS actual_count
FROM stored_hourly_stats s FULL JOIN actual a USING (hour_bucket, domain)
WHERE NOT coalesce(s.page_count = a.page_count, false)
