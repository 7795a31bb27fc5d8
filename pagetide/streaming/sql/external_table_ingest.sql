SELECT page_id, event_id, user_id, domain, title, user_name, is_bot, created_at AS timestamp, event_hour
FROM {{merge_log_into_store}}
