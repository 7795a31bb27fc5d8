SELECT log_partition, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - lag(log_offset) OVER w - 1 AS missing_records,
       lag(logged_at) OVER w AS logged_before, logged_at AS logged_after
FROM log_records
WINDOW w AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_records > 0
