-- The log records that the store takes.
SELECT * FROM {{judged_records}} WHERE rejection IS NULL
