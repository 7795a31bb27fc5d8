SELECT event_hour AS hour_bucket, domain, count(*) AS page_count
FROM (
    SELECT * FROM page_rows
    WHERE written_at <= event_hour + INTERVAL 7 HOUR
    QUALIFY row_number() OVER (PARTITION BY created_at, page_id ORDER BY write_id DESC) = 1
)
WHERE domain IS NOT NULL
GROUP BY ALL
