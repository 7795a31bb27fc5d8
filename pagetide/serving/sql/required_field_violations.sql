WITH nulls AS (
    SELECT 'page_rows' AS table_name, count(*) AS checked_rows,
           ['page_id', 'domain', 'is_bot', 'created_at', 'title', 'user_id', 'user_name', '*'] AS names,
           [count(page_id), count(domain), count(is_bot), count(created_at), count(title), count(user_id),
            count(user_name), count(domain || is_bot || title || user_name)] AS filled
    FROM {{latest_writes}}
    UNION ALL
    SELECT 'stored_hourly_stats', count(*), ['page_count', '*'], [count(page_count), count(page_count)]
    FROM stored_hourly_stats
    UNION ALL
    SELECT 'stored_bot_stats', count(*), ['created_by_bots', '*'],
           [count(created_by_bots), count(created_by_bots)]
    FROM stored_bot_stats
    UNION ALL
    SELECT 'stored_top_users', count(*), ['user_name', 'page_count', 'page_titles', '*'],
           [count(user_name), count(page_count), count(page_titles),
            count(user_name || page_count || len(page_titles))]
    FROM stored_top_users
)
SELECT table_name, unnest(names) AS column_name, checked_rows, checked_rows - unnest(filled) AS null_rows
FROM nulls
