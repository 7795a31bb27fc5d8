WITH kinds AS (
    SELECT *, CASE WHEN line_text = '' THEN 'blank'
                   WHEN NOT starts_with(line_text, 'data: ') THEN 'other'
                   WHEN json_valid(line_text[7:]) THEN 'published'
                   ELSE 'broken' END AS kind
    FROM feed_lines
)
SELECT connection_id, min(received_at) AS opened_at, max(received_at) AS closed_at,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'published') AS published_lines,
       count(*) FILTER (kind = 'broken') AS broken_lines,
       count(*) FILTER (kind = 'other') AS other_lines,
       arg_max(kind, line_id) = 'broken' AS ended_broken
FROM kinds
GROUP BY connection_id
