-- The top users of each window of the relation "windowed".
SELECT time_start, time_end, user_id,
       row_number() OVER (PARTITION BY time_start ORDER BY count(*) DESC, user_id) AS user_rank,
       last(user_name ORDER BY created_at, page_id) AS user_name, count(*) AS page_count,
       coalesce(list(title ORDER BY title) FILTER (title IS NOT NULL), []) AS page_titles
FROM windowed
GROUP BY time_start, time_end, user_id
QUALIFY user_rank <= 20
