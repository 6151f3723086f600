WITH
{delivered_trends}
SELECT *, sum(total_score) OVER (PARTITION BY class_code ORDER BY pub_year) AS cumulative_score
FROM (
    SELECT class_code, pub_year, coalesce(sum(total_score), 0) AS total_score
    FROM quarters
    WHERE feed = 'new'
    GROUP BY ALL
)
