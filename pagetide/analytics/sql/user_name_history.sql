WITH marked AS (
    SELECT *, user_name IS DISTINCT FROM
              lag(user_name) OVER (PARTITION BY user_id ORDER BY created_at, page_id) AS renamed
    FROM {{latest_writes}}
    WHERE user_id <> 0 AND user_name <> ''
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY user_id ORDER BY created_at, page_id) AS name_number
    FROM marked
)
SELECT user_id, name_number, user_name, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) AS page_count, name_number = max(name_number) OVER (PARTITION BY user_id) AS is_current
FROM numbered
GROUP BY user_id, name_number, user_name
