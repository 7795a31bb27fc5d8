SELECT DISTINCT request_id, domain, coalesce(pages, 0) AS page_count
FROM api_requests
LEFT JOIN (SELECT domain, count(*) AS pages FROM {{latest_writes}} GROUP BY domain) USING (domain)
WHERE endpoint = 'domain_count'
