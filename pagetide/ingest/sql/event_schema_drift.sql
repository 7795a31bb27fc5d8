WITH RECURSIVE members AS (
    SELECT log_partition, log_offset, logged_at, NULL::VARCHAR AS field_path, doc::JSON AS member
    FROM {{judged_records}}
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT log_partition, log_offset, logged_at, concat_ws('.', field_path, e.key), e.value
    FROM (SELECT * FROM members WHERE json_type(member) = 'OBJECT') m, json_each(m.member) e
)
SELECT field_path,
       CASE coalesce(json_type(member), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (log_partition, log_offset)) AS records,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       field_path IN ('meta.domain', 'meta.id', 'page_id', 'page_title', 'rev_timestamp',
                      'performer.user_id', 'performer.user_text', 'performer.user_is_bot') AS read_by_ingest
FROM members
WHERE field_path IS NOT NULL
GROUP BY 1, 2
