WITH placed AS (
    SELECT *, max(log_offset) FILTER (logged_at < '2025-04-02') OVER (PARTITION BY log_partition) AS start_after
    FROM {{judged_records}}
), marked AS (
    SELECT *, coalesce(log_offset > start_after, true) AS is_new FROM placed
)
SELECT log_partition, start_after, count(*) FILTER (NOT is_new) AS skipped,
       count(*) FILTER (is_new) AS consumed, count(*) FILTER (is_new AND rejection IS NULL) AS accepted,
       max(log_offset) FILTER (is_new) AS last_offset
FROM marked
GROUP BY ALL
