-- The windows that each endpoint is asked for, with their numbers of requests.
SELECT endpoint, date_trunc('hour', requested_at) - INTERVAL 7 HOUR AS window_start,
       date_trunc('hour', requested_at) - INTERVAL 1 HOUR AS window_end,
       count(DISTINCT request_id) AS requests
FROM api_requests
GROUP BY ALL
