SELECT domain, title, count(*) AS creations, count(DISTINCT user_id) AS authors,
       min(created_at) AS first_created_at, first(user_id ORDER BY created_at, page_id) AS first_user_id,
       max(created_at) AS last_created_at, last(user_id ORDER BY created_at, page_id) AS last_user_id
FROM {{latest_writes}}
WHERE domain IS NOT NULL AND title <> ''
GROUP BY domain, title
HAVING count(*) > 1
