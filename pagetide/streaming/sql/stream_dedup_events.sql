SELECT log_partition, log_offset, logged_at, string_id AS event_id, page_id, created_at
FROM {{accepted_records}}
QUALIFY string_id IS NULL
     OR row_number() OVER (PARTITION BY string_id ORDER BY logged_at, log_partition, log_offset) = 1
