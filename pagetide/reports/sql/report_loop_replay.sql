WITH seen AS (
    SELECT trigger_id, fired_at, event_hour, domain
    FROM report_triggers
    JOIN page_rows ON written_at <= fired_at
        AND event_hour >= date_trunc('hour', fired_at) - INTERVAL 7 HOUR
        AND event_hour < date_trunc('hour', fired_at) - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY trigger_id, created_at, page_id ORDER BY write_id DESC) = 1
), written AS (
    SELECT *, count(*) AS pages FROM seen WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT event_hour AS hour_bucket, domain, arg_max(pages, fired_at) AS page_count,
       max(fired_at) AS computed_at, count(*) AS runs
FROM written
GROUP BY ALL
