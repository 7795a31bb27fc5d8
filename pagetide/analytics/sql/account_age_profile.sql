WITH banded AS (
    SELECT *, CASE WHEN registered_at IS NULL THEN 'unknown'
                   WHEN created_at < registered_at THEN 'negative'
                   WHEN created_at < registered_at + INTERVAL 1 HOUR THEN 'hour'
                   WHEN created_at < registered_at + INTERVAL 24 HOUR THEN 'day'
                   WHEN created_at < registered_at + INTERVAL 30 DAY THEN 'month'
                   ELSE 'older' END AS age_band
    FROM {{logged_pages}}
)
SELECT domain, age_band, count(*) AS page_count, count(DISTINCT user_id) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY domain) AS page_share
FROM banded
GROUP BY domain, age_band
