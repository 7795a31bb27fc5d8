SELECT time_bucket(INTERVAL 10 SECOND, logged_at) AS slot_start, count(*) AS records,
       count(*) - count(rejection) AS accepted, count(rejection) AS rejected,
       CASE WHEN count(*) > count(rejection) THEN 'written' ELSE 'skipped' END AS status,
       ceil(count(*) / 1000)::BIGINT AS batches_needed
FROM {{judged_records}}
GROUP BY 1
