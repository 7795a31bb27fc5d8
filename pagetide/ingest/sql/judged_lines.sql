-- Every payload line of the feed with its typed fields and its first fault.
WITH texts AS (SELECT *, line_text[7:] AS text FROM feed_lines WHERE starts_with(line_text, 'data: '))
SELECT * FROM {{json_fields}}
