SELECT event_date, domain,
       row_number() OVER (PARTITION BY event_date, domain ORDER BY count(*) DESC, user_id) AS user_rank,
       user_id, last(user_name ORDER BY created_at, page_id) AS user_name, count(*) AS page_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date, domain) AS page_share
FROM (SELECT *, created_at::DATE AS event_date FROM {{latest_writes}})
WHERE domain IS NOT NULL AND user_id <> 0 AND is_bot IS NOT TRUE
GROUP BY event_date, domain, user_id
QUALIFY user_rank <= 20
