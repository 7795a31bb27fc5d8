SELECT start_time, end_time, user_id, first(user_name ORDER BY created_at, page_id) AS user_name,
       count(*) AS page_count
FROM (SELECT DISTINCT start_time, end_time FROM api_requests WHERE endpoint = 'active_users')
JOIN {{latest_writes}} ON created_at BETWEEN start_time AND end_time
WHERE user_id <> 0 AND user_name <> ''
GROUP BY ALL
