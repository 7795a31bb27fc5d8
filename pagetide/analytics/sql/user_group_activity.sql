WITH listed AS (
    SELECT *, list_distinct([
        g ->> '$' FOR g IN json_extract(doc, '$.performer.user_groups[*]') IF json_type(g) = 'VARCHAR'
    ]) AS names
    FROM {{logged_pages}}
)
SELECT domain, user_group, count(*) AS page_count, count(DISTINCT user_id) AS authors,
       count(*) FILTER (is_bot) AS created_by_bots
FROM (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS user_group FROM listed)
GROUP BY ALL
