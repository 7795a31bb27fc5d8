SELECT line_id, connection_id, string_id AS event_id, text AS message
FROM {{judged_lines}}
WHERE json_valid(text)
