SELECT event_hour AS hour_bucket, domain, count(*) AS page_count
FROM {{latest_writes}}
WHERE domain IS NOT NULL
GROUP BY ALL
