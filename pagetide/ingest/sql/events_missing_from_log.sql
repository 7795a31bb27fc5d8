-- The latest feed line of each event id that no readable log record holds.
SELECT string_id AS event_id, line_id, received_at, text AS message
FROM {{judged_lines}} ANTI JOIN {{judged_records}} USING (string_id)
WHERE string_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY string_id ORDER BY received_at DESC, line_id DESC) = 1
