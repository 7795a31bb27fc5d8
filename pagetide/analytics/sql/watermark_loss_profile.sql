WITH fronts AS (
    SELECT written_at::DATE AS write_date, created_at,
           max(created_at) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM (SELECT DISTINCT * FROM page_rows)
)
SELECT write_date, allowance_minutes, count(*) AS writes,
       count(*) FILTER (created_at < front - to_minutes(allowance_minutes)) AS late_writes,
       late_writes / writes AS late_share
FROM (SELECT *, unnest([1, 10, 60, 360, 1440])::BIGINT AS allowance_minutes FROM fronts)
GROUP BY 1, 2
