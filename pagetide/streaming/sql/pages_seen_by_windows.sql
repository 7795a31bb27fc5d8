-- For each window, the last write of each page that was stored by an hour after its end.
SELECT *, event_hour - to_hours(back) AS time_start, event_hour + to_hours(6 - back) AS time_end
FROM (SELECT *, unnest(range(6)) AS back FROM page_rows)
WHERE written_at <= time_end + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY back, created_at, page_id ORDER BY write_id DESC) = 1
