WITH reported AS (
    SELECT * FROM {{judged_lines}}
    WHERE rejection IS NULL
    QUALIFY row_number() OVER (PARTITION BY page_id, created_at ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT * FROM {{window_digest}}
