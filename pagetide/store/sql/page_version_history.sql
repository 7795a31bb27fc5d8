WITH compared AS (
    SELECT *, row_number() OVER w AS place,
           list_filter([
               CASE WHEN domain IS DISTINCT FROM lag(domain) OVER w THEN 'domain' END,
               CASE WHEN event_id IS DISTINCT FROM lag(event_id) OVER w THEN 'event_id' END,
               CASE WHEN is_bot IS DISTINCT FROM lag(is_bot) OVER w THEN 'is_bot' END,
               CASE WHEN title IS DISTINCT FROM lag(title) OVER w THEN 'title' END,
               CASE WHEN user_id IS DISTINCT FROM lag(user_id) OVER w THEN 'user_id' END,
               CASE WHEN user_name IS DISTINCT FROM lag(user_name) OVER w THEN 'user_name' END
           ], lambda name: name IS NOT NULL) AS changes
    FROM (SELECT DISTINCT * FROM page_rows)
    WINDOW w AS (PARTITION BY created_at, page_id ORDER BY write_id)
)
SELECT created_at, page_id, row_number() OVER v AS version, write_id, domain, event_id, is_bot, title,
       user_id, user_name, CASE WHEN place = 1 THEN [] ELSE changes END AS changed_columns,
       written_at AS valid_from, lead(written_at) OVER v AS valid_to
FROM compared
WHERE place = 1 OR len(changes) > 0
WINDOW v AS (PARTITION BY created_at, page_id ORDER BY write_id)
