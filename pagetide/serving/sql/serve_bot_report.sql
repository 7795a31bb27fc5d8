SELECT window_end, strftime(window_start, '%H:%M') AS time_start, strftime(window_end, '%H:%M') AS time_end,
       coalesce(
           list(struct_pack(domain, created_by_bots) ORDER BY domain) FILTER (domain IS NOT NULL), []
       ) AS statistics,
       requests
FROM {{asked_windows}}
LEFT JOIN stored_bot_stats s ON s.time_start = window_start AND s.time_end = window_end
WHERE endpoint = 'bot_stats'
GROUP BY window_start, window_end, requests
