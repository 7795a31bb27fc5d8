SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at, event_hour
FROM page_rows
QUALIFY row_number() OVER (PARTITION BY created_at, page_id, domain ORDER BY write_id DESC) = 1
