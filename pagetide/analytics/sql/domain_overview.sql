WITH p AS (SELECT *, count(*) OVER (PARTITION BY domain, user_id) AS own FROM {{latest_writes}})
SELECT domain, count(*) AS page_count, count(*) FILTER (is_bot) AS created_by_bots,
       count(*) FILTER (is_bot IS NULL) AS unknown_flag, created_by_bots / page_count AS bot_share,
       count(*) / (SELECT count(*) FROM p) AS page_share, count(DISTINCT user_id) AS authors,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       first(user_id ORDER BY own DESC, user_id) AS top_user_id, max(own) AS top_user_pages
FROM p
GROUP BY domain
