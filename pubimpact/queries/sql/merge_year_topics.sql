WITH
{sent},
topics AS (SELECT 'papers-' || unnest(range(2018, 2024)) AS topic),
gathered AS (
    SELECT *, count(DISTINCT topic) OVER (PARTITION BY paper_id) > 1 AS shared
    FROM topics LEFT JOIN sent USING (topic)
)
SELECT topic, count(paper_id) AS paper_count, count(DISTINCT paper_id) AS distinct_papers,
    count(DISTINCT paper_id) FILTER (shared) AS shared_papers,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM gathered
GROUP BY ALL
