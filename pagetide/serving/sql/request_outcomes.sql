WITH asked AS (
    SELECT DISTINCT *, date_trunc('hour', requested_at) - INTERVAL 7 HOUR AS window_start,
           date_trunc('hour', requested_at) - INTERVAL 1 HOUR AS window_end
    FROM api_requests
), pages AS {{latest_writes}}, leaders AS (
    SELECT * FROM stored_top_users
    QUALIFY row_number() OVER (
        PARTITION BY time_start, time_end ORDER BY page_count DESC NULLS LAST, user_id
    ) <= 20
), judged AS (
    SELECT *, CASE endpoint
        WHEN 'hourly_stats' THEN (
            SELECT bool_or(page_count IS NULL) FROM stored_hourly_stats
            WHERE hour_bucket >= window_start AND hour_bucket < window_end
              AND hour_bucket = date_trunc('hour', hour_bucket))
        WHEN 'bot_stats' THEN (
            SELECT bool_or(created_by_bots IS NULL) FROM stored_bot_stats
            WHERE time_start = window_start AND time_end = window_end)
        WHEN 'top_users' THEN (
            SELECT bool_or(user_name IS NULL OR page_count IS NULL OR page_titles IS NULL)
            FROM leaders WHERE time_start = window_start AND time_end = window_end)
        WHEN 'domains' THEN (SELECT bool_or(p.domain IS NULL) FROM pages p)
        WHEN 'domain_count' THEN (SELECT bool_or(false) FROM pages p WHERE p.domain = a.domain)
        WHEN 'active_users' THEN (
            SELECT bool_or(false) FROM pages p
            WHERE created_at BETWEEN start_time AND end_time AND p.user_id != 0 AND user_name != '')
        WHEN 'pages_by_user' THEN (
            SELECT bool_or(p.title || p.domain IS NULL) FROM pages p WHERE p.user_id = a.user_id)
        WHEN 'page_detail' THEN (
            SELECT first(p.domain || p.is_bot || p.title || p.user_name IS NULL ORDER BY created_at)
            FROM pages p WHERE p.page_id = a.page_id)
        END AS is_broken
    FROM asked a
)
SELECT request_id, endpoint,
       CASE WHEN NOT coalesce(
                endpoint IN ('hourly_stats', 'bot_stats', 'top_users', 'domains')
                OR endpoint = 'pages_by_user' AND user_id IS NOT NULL
                OR endpoint = 'domain_count' AND domain IS NOT NULL
                OR endpoint = 'page_detail' AND page_id IS NOT NULL
                OR endpoint = 'active_users' AND start_time IS NOT NULL AND end_time IS NOT NULL,
                false) THEN 'invalid'
            WHEN is_broken IS NULL THEN 'not_found'
            WHEN is_broken THEN 'broken'
            ELSE 'ok' END AS outcome
FROM judged
