SELECT event_hour, count(*) AS page_count,
       count(*) FILTER (arrival > event_hour + INTERVAL 2 HOUR) AS missed_first_run,
       count(*) FILTER (arrival > event_hour + INTERVAL 7 HOUR) AS missed_all_runs,
       max(arrival) AS last_arrival
FROM (SELECT event_hour, created_at, page_id, min(written_at) AS arrival FROM page_rows GROUP BY ALL)
GROUP BY event_hour
