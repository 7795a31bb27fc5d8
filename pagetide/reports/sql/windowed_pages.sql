-- Every current page once for each of the six windows that hold it.
SELECT p.*, event_hour - to_hours(back) AS time_start, event_hour + to_hours(6 - back) AS time_end
FROM (SELECT *, unnest(range(6)) AS back FROM {{latest_writes}}) p
