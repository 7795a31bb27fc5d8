SELECT log_partition, log_offset, coalesce(rejection, 'null_domain') AS reason,
       rejection IS NOT NULL AS rejected, string_id AS event_id, octet_length(payload) AS payload_bytes
FROM {{judged_records}}
WHERE rejection IS NOT NULL OR domain IS NULL
