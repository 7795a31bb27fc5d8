WITH p AS {{latest_writes}}, times AS (
    SELECT 'domain' AS scope, domain, created_at FROM p WHERE domain IS NOT NULL
    UNION
    SELECT 'feed', NULL, created_at FROM p
), neighbours AS (
    SELECT scope, domain, lag(created_at) OVER (PARTITION BY scope, domain ORDER BY created_at) AS silent_from,
           created_at AS silent_until
    FROM times
)
SELECT *, date_diff('hour', date_trunc('hour', silent_from), date_trunc('hour', silent_until)) - 1 AS empty_hours
FROM neighbours
WHERE silent_until > silent_from + INTERVAL 1 HOUR
