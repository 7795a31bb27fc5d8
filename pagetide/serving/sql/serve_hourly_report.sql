SELECT window_end, hour_bucket, strftime(hour_bucket, '%H:%M') AS time_start,
       strftime(hour_bucket + INTERVAL 1 HOUR, '%H:%M') AS time_end,
       list(MAP([domain], [page_count]) ORDER BY domain) AS statistics, requests
FROM {{asked_windows}}
JOIN stored_hourly_stats ON hour_bucket >= window_start AND hour_bucket < window_end
WHERE endpoint = 'hourly_stats' AND hour_bucket = date_trunc('hour', hour_bucket)
GROUP BY window_end, hour_bucket, requests
