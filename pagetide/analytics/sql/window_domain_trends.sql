WITH counts AS (
    SELECT time_start, time_end, domain, count(*) AS page_count, count(*) FILTER (is_bot) / count(*) AS bot_share
    FROM {{windowed_pages}}
    WHERE domain IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, rank() OVER (PARTITION BY c.time_start ORDER BY c.page_count DESC) AS domain_rank,
       coalesce(earlier.page_count, 0) AS previous_count, c.page_count / earlier.page_count AS growth
FROM counts c LEFT JOIN counts earlier ON earlier.domain = c.domain AND earlier.time_end = c.time_start
