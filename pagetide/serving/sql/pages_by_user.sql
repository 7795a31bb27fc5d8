SELECT user_id, page_id, title, domain, created_at
FROM {{latest_writes}}
WHERE user_id IN (SELECT user_id FROM api_requests WHERE endpoint = 'pages_by_user')
