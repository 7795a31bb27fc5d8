WITH marked AS (
    SELECT *, time_start - INTERVAL 1 HOUR IS DISTINCT FROM
              lag(time_start) OVER (PARTITION BY user_id ORDER BY time_start) AS enters
    FROM {{backfill_top_users}}
), numbered AS (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY user_id ORDER BY time_start) AS streak FROM marked
)
SELECT user_id, min(time_start) AS first_start, max(time_start) AS last_start, count(*) AS window_count,
       min(user_rank) AS best_rank, max(page_count) AS peak_pages
FROM numbered
GROUP BY user_id, streak
