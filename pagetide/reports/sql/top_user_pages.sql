SELECT time_start, time_end, user_id, user_rank, page_count, created_at, page_id, domain, title
FROM {{backfill_top_users}} JOIN {{windowed_pages}} USING (time_start, time_end, user_id)
