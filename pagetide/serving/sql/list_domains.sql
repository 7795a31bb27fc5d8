SELECT domain, row_number() OVER (ORDER BY domain) AS sort_position
FROM (SELECT DISTINCT domain FROM {{latest_writes}} WHERE domain IS NOT NULL)
