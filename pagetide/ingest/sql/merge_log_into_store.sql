WITH logged AS (
    SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at, event_hour
    FROM {{logged_pages}}
), existing AS (
    SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at, event_hour
    FROM {{latest_writes}}
)
SELECT l.*, CASE WHEN e.page_id IS NULL THEN 'inserted'
                 WHEN l IS DISTINCT FROM e THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM logged l LEFT JOIN existing e ON l.page_id = e.page_id AND l.created_at = e.created_at
UNION ALL
SELECT *, 'kept' FROM existing ANTI JOIN logged USING (page_id, created_at)
