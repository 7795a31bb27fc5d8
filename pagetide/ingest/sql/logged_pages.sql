-- The last accepted delivery of each page.
SELECT * FROM {{accepted_records}}
QUALIFY row_number() OVER (
    PARTITION BY page_id, created_at ORDER BY logged_at DESC, log_partition DESC, log_offset DESC
) = 1
