SELECT 'hourly' AS report, hour_bucket AS time_start, hour_bucket + INTERVAL 1 HOUR AS time_end, domain,
       NULL::BIGINT AS user_id, NULL::VARCHAR AS user_name, page_count, NULL::VARCHAR[] AS page_titles
FROM {{backfill_hourly_stats}}
WHERE hour_bucket >= '2025-03-28 20:00:00' AND hour_bucket < '2025-03-29 02:00:00'
UNION ALL
SELECT 'bots', time_start, time_end, domain, NULL, NULL, created_by_bots, NULL
FROM {{backfill_bot_stats}}
WHERE time_start = '2025-03-28 20:00:00'
UNION ALL
SELECT 'top_users', time_start, time_end, NULL, user_id, user_name, page_count, page_titles
FROM {{backfill_top_users}}
WHERE time_start = '2025-03-28 20:00:00'
