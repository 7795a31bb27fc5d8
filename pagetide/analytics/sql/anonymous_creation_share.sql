SELECT created_at::DATE AS event_date, domain, count(*) AS page_count,
       count(*) FILTER (raw_user IS NULL) AS anonymous_pages, anonymous_pages / page_count AS anonymous_share
FROM (
    SELECT * FROM {{judged_records}}
    WHERE page_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY page_id, created_at ORDER BY logged_at DESC, log_partition DESC, log_offset DESC
    ) = 1
)
GROUP BY 1, 2
