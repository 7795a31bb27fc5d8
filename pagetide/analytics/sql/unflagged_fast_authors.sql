WITH spans AS (
    SELECT user_id, created_at, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_span
    FROM {{latest_writes}}
    WHERE user_id <> 0 AND is_bot IS NOT TRUE
)
SELECT user_id, max(in_span) AS peak_pages, first(created_at ORDER BY in_span DESC, created_at) AS peak_start,
       count(*) AS page_count
FROM spans
GROUP BY user_id
HAVING peak_pages >= 5
