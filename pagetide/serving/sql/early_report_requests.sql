WITH asked AS (
    SELECT DISTINCT request_id, requested_at, date_trunc('hour', requested_at) AS clock_hour
    FROM api_requests
    WHERE endpoint IN ('hourly_stats', 'bot_stats', 'top_users')
), runs AS (
    SELECT date_trunc('hour', fired_at) AS clock_hour, min(fired_at) AS first_run_at
    FROM report_triggers
    GROUP BY ALL
)
SELECT clock_hour - INTERVAL 7 HOUR AS time_start, clock_hour - INTERVAL 1 HOUR AS time_end,
       first_run_at, count(*) AS requests,
       count(*) FILTER (coalesce(requested_at < first_run_at, true)) AS early_requests
FROM asked LEFT JOIN runs USING (clock_hour)
GROUP BY ALL
