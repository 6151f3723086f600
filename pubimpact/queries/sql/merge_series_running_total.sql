WITH
{delivered_trends}
SELECT * REPLACE (sum(total_score) OVER so_far AS cumulative_score)
FROM merged
WINDOW so_far AS (PARTITION BY class_code ORDER BY pub_year, pub_quarter)
