SELECT log_partition, log_offset, page_id, event_id, user_id, domain, title, user_name, is_bot,
       created_at, event_hour
FROM {{accepted_records}}
