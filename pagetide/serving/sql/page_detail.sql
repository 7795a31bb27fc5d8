WITH earliest AS (
    SELECT * FROM {{latest_writes}} QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY created_at) = 1
)
SELECT request_id, page_id, write_id IS NOT NULL AS found, domain, is_bot, created_at, title,
       user_id, user_name
FROM (SELECT DISTINCT request_id, page_id FROM api_requests WHERE endpoint = 'page_detail')
LEFT JOIN earliest USING (page_id)
