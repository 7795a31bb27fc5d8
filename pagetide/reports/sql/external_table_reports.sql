WITH hourly AS (
    SELECT *, true AS is_fresh FROM {{backfill_hourly_stats}}
    WHERE hour_bucket >= '2025-03-30 19:00:00' AND hour_bucket < '2025-03-31 01:00:00'
    UNION ALL BY NAME FROM stored_hourly_stats
), bots AS (
    SELECT *, true AS is_fresh FROM {{backfill_bot_stats}} WHERE time_start = '2025-03-30 19:00:00'
    UNION ALL BY NAME FROM stored_bot_stats
), top_users AS (
    SELECT *, true AS is_fresh FROM {{backfill_top_users}} WHERE time_start = '2025-03-30 19:00:00'
    UNION ALL BY NAME FROM stored_top_users
), together AS (
    SELECT 'hourly' AS report, hour_bucket AS time_start, hour_bucket + INTERVAL 1 HOUR AS time_end,
           domain, NULL::VARCHAR AS user_id, NULL::VARCHAR AS user_name, page_count,
           NULL::VARCHAR[] AS page_titles, is_fresh
    FROM hourly
    UNION ALL
    SELECT 'bots', time_start, time_end, domain, NULL, NULL, created_by_bots, NULL, is_fresh FROM bots
    UNION ALL
    SELECT 'top_users', time_start, time_end, NULL, user_id::VARCHAR, user_name, page_count,
           page_titles, is_fresh
    FROM top_users
)
SELECT * EXCLUDE (is_fresh) FROM together
QUALIFY row_number() OVER (
    PARTITION BY report, time_start, time_end, domain, user_id ORDER BY is_fresh NULLS LAST
) = 1
