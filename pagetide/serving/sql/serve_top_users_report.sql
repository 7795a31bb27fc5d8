SELECT window_end, strftime(window_start, '%H:%M') AS time_start, strftime(window_end, '%H:%M') AS time_end,
       coalesce(
           list(struct_pack(user_id, user_name, page_count, page_titles)
                ORDER BY page_count DESC NULLS LAST, user_id) FILTER (user_id IS NOT NULL),
           []
       )[:20] AS top_users,
       requests
FROM {{asked_windows}}
LEFT JOIN stored_top_users s ON s.time_start = window_start AND s.time_end = window_end
WHERE endpoint = 'top_users'
GROUP BY window_start, window_end, requests
