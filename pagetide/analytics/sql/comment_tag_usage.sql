SELECT tag, count(*) AS page_count, count(DISTINCT user_id) AS authors, count(DISTINCT domain) AS domains,
       count(*) FILTER (is_bot) AS created_by_bots
FROM (
    SELECT *, unnest(list_distinct([
        lower(t) FOR t IN regexp_extract_all(' ' || comment_text, '[ (]#([A-Za-z][A-Za-z0-9_]*)', 1)
    ])) AS tag
    FROM {{logged_pages}}
)
GROUP BY tag
