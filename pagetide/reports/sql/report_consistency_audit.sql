WITH bot_windows AS (SELECT DISTINCT time_start, time_end FROM stored_bot_stats),
     user_windows AS (SELECT time_start, time_end, count(*) AS users FROM stored_top_users GROUP BY ALL)
SELECT time_start, time_end, 'top_users_missing' AS finding, NULL::VARCHAR AS domain,
       NULL::BIGINT AS user_id, NULL::BIGINT AS observed, NULL::BIGINT AS allowed
FROM bot_windows ANTI JOIN user_windows USING (time_start, time_end)
UNION ALL
SELECT time_start, time_end, 'bots_missing', NULL, NULL, NULL, NULL
FROM user_windows ANTI JOIN bot_windows USING (time_start, time_end)
UNION ALL
SELECT time_start, time_end, 'too_many_users', NULL, NULL, users, 20 FROM user_windows WHERE users > 20
UNION ALL
SELECT time_start, time_end, 'bots_above_total', b.domain, NULL, created_by_bots,
       coalesce(sum(page_count), 0)::BIGINT AS total
FROM stored_bot_stats b
LEFT JOIN stored_hourly_stats h
    ON h.domain = b.domain AND hour_bucket >= time_start AND hour_bucket < time_end
GROUP BY time_start, time_end, b.domain, created_by_bots
HAVING created_by_bots > total
UNION ALL
SELECT time_start, time_end, 'titles_above_count', NULL, user_id, len(page_titles), page_count
FROM stored_top_users
WHERE len(page_titles) > page_count
