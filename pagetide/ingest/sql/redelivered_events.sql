SELECT string_id AS event_id, count(*) AS deliveries, count(DISTINCT log_partition) AS partition_count,
       count(DISTINCT payload) AS payload_versions,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM {{judged_records}}
WHERE string_id IS NOT NULL
GROUP BY string_id
HAVING count(*) > 1
