parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM paper_messages
),
listed AS (
    SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN doc -> '$[*]' ELSE [doc] END AS items
    FROM parsed
),
elements AS (
    SELECT topic, msg_offset, payload IS NULL AS no_payload, doc IS NULL AS unreadable,
        generate_subscripts(items, 1)::INT AS pos, unnest(items) AS item
    FROM listed
),
sent AS (
    SELECT topic, msg_offset, pos, substr(topic, length('papers-') + 1) AS batch,
        item ->> 'id' AS paper_id,
        nullif(item ->> 'publicDate', '') AS public_date,
        nullif(item ->> 'source', '') AS source_weight,
        nullif(item ->> 'coAuthorship', '') AS author_count,
        nullif(item ->> 'citationCount', '') AS citation_count,
        nullif(item ->> 'refCount', '') AS ref_count,
        CASE
            WHEN json_type(item, '$.Class') <> 'ARRAY' THEN nullif(item ->> 'Class', '')
            WHEN list_count(item ->> '$.Class[*]') = 0 AND json_exists(item, '$.Class') THEN '[]'
            WHEN json_array_length(item, '$.Class') > 0
                THEN '[''' || array_to_string(item ->> '$.Class[*]', ''', ''') || ''']'
        END AS class_list
    FROM elements
    WHERE (item ->> 'id') <> ''
)
