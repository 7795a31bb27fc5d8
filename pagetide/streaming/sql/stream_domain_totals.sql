SELECT domain, count(DISTINCT (page_id, created_at)) AS page_count, count(*) AS deliveries,
       min(logged_at) AS first_logged_at, max(created_at) AS last_created_at
FROM {{accepted_records}}
WHERE domain IS NOT NULL
GROUP BY domain
