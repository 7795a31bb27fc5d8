-- The current pages: the last write of each key.
SELECT * FROM page_rows
QUALIFY row_number() OVER (PARTITION BY event_hour, created_at, page_id ORDER BY write_id DESC) = 1
