WITH fresh AS (
    SELECT * FROM {{backfill_hourly_stats}}
    WHERE hour_bucket >= '2025-03-28 20:00:00' AND hour_bucket < '2025-03-29 02:00:00'
)
SELECT *, 'inserted' AS origin FROM fresh ANTI JOIN stored_hourly_stats USING (hour_bucket, domain)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN stored_hourly_stats USING (hour_bucket, domain)
UNION ALL
SELECT *, 'kept' FROM stored_hourly_stats ANTI JOIN fresh USING (hour_bucket, domain)
