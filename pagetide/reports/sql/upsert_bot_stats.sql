WITH fresh AS (SELECT * FROM {{backfill_bot_stats}} WHERE time_start = '2025-03-28 20:00:00')
SELECT *, 'inserted' AS origin FROM fresh ANTI JOIN stored_bot_stats USING (time_start, time_end, domain)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN stored_bot_stats USING (time_start, time_end, domain)
UNION ALL
SELECT *, 'kept' FROM stored_bot_stats ANTI JOIN fresh USING (time_start, time_end, domain)
