WITH p AS (
    SELECT *, count(*) OVER (PARTITION BY domain, user_id) AS own FROM {{latest_writes}} WHERE user_id <> 0
)
SELECT user_id, last(user_name ORDER BY created_at, page_id) FILTER (user_name <> '') AS user_name,
       count(*) AS page_count, count(*) FILTER (is_bot) AS bot_pages, count(DISTINCT domain) AS domains,
       first(domain ORDER BY own DESC, domain) FILTER (domain IS NOT NULL) AS main_domain,
       count(DISTINCT created_at::DATE) AS active_days,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       rank() OVER (ORDER BY count(*) DESC) AS overall_rank
FROM p
GROUP BY user_id
