SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, page_id) AS page_number,
       count(*) OVER (PARTITION BY user_id) AS author_pages, page_id, title, domain, created_at
FROM {{latest_writes}}
