SELECT domain, try_cast(doc ->> '$.page_namespace' AS BIGINT) AS page_namespace, count(*) AS page_count,
       count(*) FILTER (is_redirect) AS redirects, count(*) FILTER (is_bot) AS created_by_bots,
       sum(size)::BIGINT AS total_bytes,
       list(size ORDER BY size NULLS LAST)[(count(size) + 1) // 2] AS median_bytes
FROM (SELECT *, try_cast(doc ->> '$.rev_len' AS BIGINT) AS size FROM {{logged_pages}})
GROUP BY 1, 2
