-- Every log record with its typed fields and its first fault.
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM log_records)
SELECT * FROM {{json_fields}}
