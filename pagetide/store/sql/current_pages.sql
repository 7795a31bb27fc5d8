SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at, event_hour,
       write_id, writes, first_written_at
FROM {{latest_writes}}
JOIN (
    SELECT created_at, page_id, count(DISTINCT write_id) AS writes, min(written_at) AS first_written_at
    FROM page_rows
    GROUP BY ALL
) USING (created_at, page_id)
