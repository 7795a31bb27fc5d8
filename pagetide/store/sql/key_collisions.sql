WITH per_site AS (
    SELECT * FROM page_rows
    QUALIFY row_number() OVER (PARTITION BY created_at, page_id, domain ORDER BY write_id DESC) = 1
)
SELECT lost.write_id AS lost_write_id, created_at, page_id, lost.domain AS lost_domain,
       lost.title AS lost_title, lost.user_id AS lost_user_id,
       kept.write_id AS kept_write_id, kept.domain AS kept_domain
FROM per_site lost JOIN {{latest_writes}} kept USING (created_at, page_id)
WHERE lost.write_id <> kept.write_id
