WITH wanted AS (
    SELECT time_end - INTERVAL 6 HOUR AS time_start, time_end
    FROM (
        SELECT unnest(generate_series(
            date_trunc('hour', min(fired_at)), date_trunc('hour', max(fired_at)), INTERVAL 1 HOUR
        )) - INTERVAL 1 HOUR AS time_end
        FROM report_triggers
    )
)
SELECT time_start, time_end, 'bots' AS report, count(domain) AS rows_written,
       coalesce(sum(created_by_bots), 0)::BIGINT AS page_count
FROM (SELECT * FROM wanted ANTI JOIN stored_bot_stats USING (time_start, time_end))
LEFT JOIN {{backfill_bot_stats}} USING (time_start, time_end)
GROUP BY ALL
UNION ALL
SELECT time_start, time_end, 'top_users', count(user_id), coalesce(sum(page_count), 0)::BIGINT
FROM (SELECT * FROM wanted ANTI JOIN stored_top_users USING (time_start, time_end))
LEFT JOIN {{backfill_top_users}} USING (time_start, time_end)
GROUP BY ALL
