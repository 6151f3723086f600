WITH
{landed_papers},
{report},
feeds AS (SELECT if(batch = 'articles', 'existing', 'new') AS feed, * FROM report),
{trends}
SELECT *, sum(total_score) OVER (PARTITION BY class_code ORDER BY pub_year) AS cumulative_score
FROM yearly
