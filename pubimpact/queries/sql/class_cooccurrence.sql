WITH
{class_entries},
listed AS (SELECT *, count(*) OVER (PARTITION BY class_code) AS class_papers FROM entries)
SELECT a.class_code AS class_a, b.class_code AS class_b, count(*) AS shared_papers,
    sum(a.score)::DOUBLE AS shared_score,
    count(*) / (max(a.class_papers) + max(b.class_papers) - count(*)) AS overlap
FROM listed AS a JOIN listed AS b USING (batch, paper_id)
WHERE a.class_code < b.class_code
GROUP BY ALL
