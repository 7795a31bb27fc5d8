WITH p AS (
    SELECT *, count(*) OVER (PARTITION BY event_hour, domain, user_id) AS own
    FROM {{latest_writes}}
    WHERE domain IS NOT NULL
)
SELECT event_hour AS hour_bucket, domain, count(*) AS page_count,
       coalesce(sum(count(*)) OVER (
           PARTITION BY domain ORDER BY event_hour
           RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0)::BIGINT AS previous_pages,
       count(*) FILTER (is_bot) AS created_by_bots, count(DISTINCT user_id) AS authors,
       first(user_id ORDER BY own DESC, user_id) AS top_user_id
FROM p
GROUP BY event_hour, domain
QUALIFY page_count >= 5 AND 6 * page_count >= previous_pages
