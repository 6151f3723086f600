WITH
{sent}
SELECT topic, msg_offset, if(unreadable, 0, pos) AS pos,
    CASE
        WHEN no_payload THEN 'no_payload'
        WHEN unreadable THEN 'bad_json'
        WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
        ELSE 'no_id'
    END AS reason
FROM elements ANTI JOIN sent USING (topic, msg_offset, pos)
