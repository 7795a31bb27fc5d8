WITH creations AS (
    SELECT DISTINCT user_id, created_at, page_id
    FROM page_rows
    WHERE user_id <> 0 AND written_at <= created_at + INTERVAL 6 HOUR
), marked AS (
    SELECT *, created_at - INTERVAL 30 MINUTE
              > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS after_pause
    FROM creations
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS pauses
    FROM marked
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS page_count
FROM numbered
GROUP BY user_id, pauses
