WITH p AS (
    SELECT user_id, created_at::DATE AS active_on, min(created_at::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM {{latest_writes}}
    WHERE user_id <> 0
)
SELECT cohort_date, date_diff('day', cohort_date, active_on) AS days_later,
       count(DISTINCT user_id) AS active_authors, count(*) AS page_count, cohort_size,
       active_authors / cohort_size AS retention
FROM p JOIN (SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM p GROUP BY 1) USING (cohort_date)
GROUP BY cohort_date, days_later, cohort_size
