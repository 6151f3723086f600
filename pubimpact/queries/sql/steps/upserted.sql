stored AS (
WITH
{landed_papers}
FROM papers
),
newest AS (
WITH
{sent_papers}
SELECT * EXCLUDE (topic, msg_offset, pos)
FROM typed
QUALIFY row_number() OVER (PARTITION BY batch, paper_id ORDER BY msg_offset DESC, pos DESC) = 1
),
changed AS (FROM newest EXCEPT FROM stored),
upserted AS (
    SELECT *, 'unchanged' AS outcome FROM stored ANTI JOIN changed USING (batch, paper_id)
    UNION ALL
    SELECT *, 'updated' FROM changed SEMI JOIN stored USING (batch, paper_id)
    UNION ALL
    SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (batch, paper_id)
)
