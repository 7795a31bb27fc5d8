-- The three reports of every window in one row, for the pages in the relation "reported".
WITH windowed AS (
    SELECT *, event_hour - to_hours(back) AS time_start, event_hour + to_hours(6 - back) AS time_end
    FROM (SELECT *, unnest(range(6)) AS back FROM reported)
), leaders AS (
    SELECT time_start, list(user_id ORDER BY user_rank) AS top_user_ids FROM {{ranked_users}} GROUP BY 1
)
SELECT time_start, time_end, count(domain) AS page_count, count(DISTINCT domain) AS domains,
       count(domain) FILTER (is_bot) AS created_by_bots, top_user_ids
FROM windowed JOIN leaders USING (time_start)
GROUP BY ALL
