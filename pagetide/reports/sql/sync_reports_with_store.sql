WITH reported AS {{merge_log_into_store}}
SELECT * FROM {{window_digest}}
