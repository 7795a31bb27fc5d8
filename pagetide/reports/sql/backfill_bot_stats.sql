SELECT time_start, time_end, domain, count(*) AS created_by_bots
FROM {{windowed_pages}}
WHERE is_bot AND domain IS NOT NULL
GROUP BY ALL
