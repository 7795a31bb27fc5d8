WITH fresh AS (
    SELECT * EXCLUDE (user_rank) FROM {{backfill_top_users}} WHERE time_start = '2025-03-28 20:00:00'
)
SELECT *, 'inserted' AS origin FROM fresh ANTI JOIN stored_top_users USING (time_start, time_end, user_id)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN stored_top_users USING (time_start, time_end, user_id)
UNION ALL
SELECT *, 'kept' FROM stored_top_users ANTI JOIN fresh USING (time_start, time_end, user_id)
