WITH
{sent}
SELECT * EXCLUDE (topic, msg_offset, pos) FROM sent
