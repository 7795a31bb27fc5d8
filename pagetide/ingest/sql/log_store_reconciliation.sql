WITH due AS (
    SELECT * FROM {{accepted_records}}
    WHERE logged_at <= (SELECT max(written_at) FROM page_rows)
    QUALIFY row_number() OVER (
        PARTITION BY page_id, created_at ORDER BY logged_at DESC, log_partition DESC, log_offset DESC
    ) = 1
)
SELECT created_at, page_id, log_partition, log_offset,
       CASE WHEN p.write_id IS NULL THEN 'missing'
            WHEN (p.domain, p.title, p.user_id, p.is_bot)
                 IS DISTINCT FROM (d.domain, d.title, d.user_id, d.is_bot) THEN 'different'
            ELSE 'same' END AS status
FROM due d LEFT JOIN {{latest_writes}} p USING (created_at, page_id)
