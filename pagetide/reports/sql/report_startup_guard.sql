WITH wanted AS (
    SELECT date_trunc('hour', fired_at) - INTERVAL 7 HOUR AS time_start,
           date_trunc('hour', fired_at) - INTERVAL 1 HOUR AS time_end, count(*) AS startups
    FROM report_triggers
    WHERE cause = 'startup'
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN EXISTS (
        SELECT 1 FROM stored_bot_stats s WHERE s.time_start = w.time_start AND s.time_end = w.time_end
    ) THEN 'skipped' ELSE 'computed' END AS action
    FROM wanted w
)
SELECT time_start, time_end, startups, action,
       count(DISTINCT (event_hour, domain)) FILTER (domain IS NOT NULL) AS hourly_rows,
       count(DISTINCT domain) FILTER (is_bot) AS bot_rows,
       least(20, count(DISTINCT user_id)) AS top_user_rows
FROM judged
LEFT JOIN {{latest_writes}} ON action = 'computed' AND event_hour >= time_start AND event_hour < time_end
GROUP BY ALL
