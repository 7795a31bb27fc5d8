SELECT line_id, f.string_id AS event_id, received_at, min(r.logged_at) AS logged_at,
       (epoch_us(min(r.logged_at)) - epoch_us(received_at)) // 1000 AS lag_ms,
       CASE WHEN min(r.logged_at) IS NOT NULL THEN 'delivered'
            WHEN received_at + INTERVAL 10 MINUTE <= (SELECT max(logged_at) FROM log_records) THEN 'lost'
            ELSE 'pending' END AS status
FROM {{judged_lines}} f
LEFT JOIN {{judged_records}} r
    ON r.string_id = f.string_id AND r.logged_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
WHERE f.string_id IS NOT NULL
GROUP BY line_id, f.string_id, received_at
