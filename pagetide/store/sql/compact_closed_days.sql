SELECT event_hour::DATE AS event_date,
       event_hour::DATE < (SELECT max(written_at)::DATE FROM page_rows) AS is_closed,
       write_id, written_at, page_id, event_id, user_id, domain, title, user_name, is_bot,
       created_at, event_hour
FROM page_rows
QUALIFY NOT is_closed OR row_number() OVER (PARTITION BY created_at, page_id ORDER BY write_id DESC) = 1
