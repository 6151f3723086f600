WITH
{landed_papers},
repeats AS (
    SELECT batch, paper_id, count(*) AS copies, count(DISTINCT typed) AS versions
    FROM typed
    GROUP BY ALL
)
FROM papers JOIN repeats USING (batch, paper_id)
