WITH
{upserted},
papers AS (
    SELECT * REPLACE (['old', batch] AS batch) FROM stored
    UNION ALL BY NAME
    SELECT * REPLACE (['new', batch] AS batch) FROM upserted
),
{report}
SELECT batch[2] AS batch, class_code, pub_year, pub_quarter,
    max(total_score) FILTER (batch[1] = 'old') AS old_score,
    max(total_score) FILTER (batch[1] = 'new') AS new_score,
    max(if(batch[1] = 'old', paper_count, 0)) AS old_count,
    max(if(batch[1] = 'new', paper_count, 0)) AS new_count
FROM report
GROUP BY ALL
HAVING old_score IS DISTINCT FROM new_score OR old_count <> new_count
