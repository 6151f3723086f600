WITH
{sent},
sizes AS (SELECT topic, msg_offset, count(*) AS papers FROM sent GROUP BY ALL),
pauses AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY topic ORDER BY sent_at) AS pause
    FROM paper_messages LEFT JOIN sizes USING (topic, msg_offset)
),
runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 20 SECOND) OVER in_time AS run
    FROM pauses
    WINDOW in_time AS (PARTITION BY topic ORDER BY sent_at)
)
SELECT topic, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS message_count,
    coalesce(sum(papers), 0)::BIGINT AS paper_count
FROM runs
GROUP BY topic, run
