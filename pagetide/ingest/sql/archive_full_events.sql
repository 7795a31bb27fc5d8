SELECT log_partition, log_offset, logged_at::DATE AS log_date, doc ->> '$."$schema"' AS schema_name,
       domain, comment_text,
       try_cast(doc ->> '$.page_namespace' AS BIGINT) AS page_namespace,
       try_cast(doc ->> '$.rev_id' AS BIGINT) AS rev_id,
       try_cast(doc ->> '$.rev_len' AS BIGINT) AS rev_len,
       try_cast(doc ->> '$.performer.user_edit_count' AS BIGINT) AS user_edit_count,
       try_cast(doc ->> '$.rev_slots.main.rev_slot_size' AS BIGINT) AS main_slot_size,
       is_redirect AS page_is_redirect,
       CASE WHEN json_type(doc, '$.performer.user_groups') = 'ARRAY'
            THEN doc ->> '$.performer.user_groups[*]' END AS user_groups,
       registered_at
FROM {{judged_records}}
WHERE doc IS NOT NULL
