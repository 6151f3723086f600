WITH
{sent_papers}
SELECT DISTINCT * EXCLUDE (topic, msg_offset, pos) FROM typed
