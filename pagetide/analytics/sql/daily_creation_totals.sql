SELECT ['day_domain', 'day', 'domain', 'all'][1 + GROUPING(event_date, domain)] AS grain, event_date, domain,
       count(*) AS page_count, count(*) FILTER (is_bot) AS created_by_bots,
       count(DISTINCT user_id) FILTER (user_id <> 0) AS authors
FROM (SELECT *, created_at::DATE AS event_date FROM {{latest_writes}})
GROUP BY CUBE (event_date, domain)
HAVING count(*) > 0
