-- The typed fields and the first fault of each JSON text in the relation "texts".
WITH objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM texts
), raw AS (
    SELECT *, doc ->> '$.page_id' AS raw_page, doc ->> '$.performer.user_id' AS raw_user,
           doc ->> '$.rev_timestamp' AS raw_time,
           doc ->> '$.performer.user_registration_dt' AS raw_registration,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' AS iso
    FROM objects
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_page, '-?\d+') THEN try_cast(raw_page AS BIGINT) END AS page_id,
           CASE WHEN regexp_full_match(raw_user, '-?\d+') THEN try_cast(raw_user AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(raw_time, iso)
                THEN make_timestamp(epoch_us(try_cast(raw_time AS TIMESTAMPTZ))) END AS created_at,
           CASE WHEN regexp_full_match(raw_registration, iso)
                THEN make_timestamp(epoch_us(try_cast(raw_registration AS TIMESTAMPTZ))) END AS registered_at,
           doc ->> '$.meta.id' AS event_id,
           CASE WHEN json_type(doc, '$.meta.id') = 'VARCHAR' THEN doc ->> '$.meta.id' END AS string_id,
           CASE WHEN json_type(doc, '$.comment') = 'VARCHAR' THEN doc ->> '$.comment' END AS comment_text,
           doc ->> '$.meta.domain' AS domain,
           doc ->> '$.page_title' AS title,
           doc ->> '$.performer.user_text' AS user_name,
           CASE WHEN json_type(doc, '$.performer.user_is_bot') = 'BOOLEAN'
                THEN (doc ->> '$.performer.user_is_bot') = 'true' END AS is_bot,
           CASE WHEN json_type(doc, '$.page_is_redirect') = 'BOOLEAN'
                THEN (doc ->> '$.page_is_redirect') = 'true' END AS is_redirect
    FROM raw
)
SELECT *, date_trunc('hour', created_at) AS event_hour,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN created_at IS NULL THEN 'bad_timestamp'
            WHEN page_id IS NULL THEN 'bad_page_id' END AS rejection
FROM typed
