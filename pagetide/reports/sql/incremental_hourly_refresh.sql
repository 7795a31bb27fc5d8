WITH earlier_pages AS (
    SELECT * FROM page_rows
    WHERE written_at <= '2025-03-30 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY created_at, page_id ORDER BY write_id DESC) = 1
), earlier AS (
    SELECT event_hour AS hour_bucket, domain, count(*) AS page_count
    FROM earlier_pages
    WHERE domain IS NOT NULL
    GROUP BY ALL
)
SELECT hour_bucket, domain, coalesce(earlier.page_count, 0) AS old_count,
       coalesce(later.page_count, 0) AS new_count
FROM earlier FULL JOIN {{backfill_hourly_stats}} later USING (hour_bucket, domain)
WHERE old_count <> new_count
