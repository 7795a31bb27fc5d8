WITH stored AS {{latest_writes}}, site_parts AS (
    SELECT part_number, list(domain ORDER BY domain) AS domains
    FROM (SELECT domain, (row_number() OVER (ORDER BY domain) + 999) // 1000 AS part_number
          FROM (SELECT DISTINCT domain FROM stored WHERE domain IS NOT NULL))
    GROUP BY part_number
), page_parts AS (
    SELECT user_id, part_number,
           list({page_id: page_id, title: title, domain: domain, 'timestamp': created_at}
                ORDER BY created_at, page_id) AS pages
    FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY created_at, page_id) + 999)
                    // 1000 AS part_number FROM stored)
    GROUP BY user_id, part_number
), user_parts AS (
    SELECT start_time, end_time, part_number,
           list({user_id: user_id, user_name: user_name, page_count: page_count} ORDER BY user_id) AS users
    FROM (SELECT *, (row_number() OVER (PARTITION BY start_time, end_time ORDER BY user_id) + 999)
                    // 1000 AS part_number FROM {{active_users}})
    GROUP BY start_time, end_time, part_number
), details AS (
    SELECT page_id,
           first({page_id: page_id, domain: domain, is_bot: is_bot, 'timestamp': created_at,
                  title: title, user_id: user_id, user_name: user_name} ORDER BY created_at) AS detail
    FROM stored
    GROUP BY page_id
), answers AS (
    FROM (SELECT DISTINCT endpoint FROM api_requests WHERE endpoint = 'domains')
    LEFT JOIN site_parts ON true
    UNION ALL BY NAME
    FROM (SELECT DISTINCT endpoint, user_id FROM api_requests
          WHERE endpoint = 'pages_by_user' AND user_id IS NOT NULL)
    LEFT JOIN page_parts USING (user_id)
    UNION ALL BY NAME
    SELECT DISTINCT endpoint, domain,
           (SELECT count(*) FROM stored WHERE stored.domain = api_requests.domain) AS page_count
    FROM api_requests WHERE endpoint = 'domain_count' AND domain IS NOT NULL
    UNION ALL BY NAME
    FROM (SELECT DISTINCT endpoint, page_id FROM api_requests
          WHERE endpoint = 'page_detail' AND page_id IS NOT NULL)
    LEFT JOIN details USING (page_id)
    UNION ALL BY NAME
    FROM (SELECT DISTINCT endpoint, start_time, end_time FROM api_requests
          WHERE endpoint = 'active_users' AND start_time IS NOT NULL AND end_time IS NOT NULL)
    LEFT JOIN user_parts USING (start_time, end_time)
)
SELECT endpoint, user_id, domain, page_id, start_time, end_time,
       coalesce(part_number, 1) AS part_number,
       if(endpoint = 'domains', coalesce(domains, []), NULL) AS domains,
       if(endpoint = 'pages_by_user', coalesce(pages, []), NULL) AS pages, page_count, detail,
       if(endpoint = 'active_users', coalesce(users, []), NULL) AS users
FROM answers
