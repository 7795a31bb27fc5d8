WITH writes AS (
    SELECT DISTINCT write_id, written_at, created_at, page_id, domain FROM page_rows
), spans AS (
    SELECT w.write_id, w.domain, w.written_at, min(later.written_at) AS hidden_at
    FROM writes w
    LEFT JOIN writes later
        ON later.created_at = w.created_at AND later.page_id = w.page_id AND later.write_id > w.write_id
    GROUP BY ALL
), asked AS (
    SELECT DISTINCT request_id, requested_at, domain FROM api_requests WHERE endpoint = 'domain_count'
)
SELECT request_id, requested_at, domain,
       count(*) FILTER (written_at <= requested_at AND coalesce(requested_at < hidden_at, true)) AS page_count
FROM asked LEFT JOIN spans USING (domain)
GROUP BY ALL
