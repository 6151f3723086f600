covered AS (
    SELECT class_code, pub_year, pub_quarter, total_score, paper_count
    FROM series_rows
    WHERE feed IN ('existing', 'new') AND class_code IS NOT NULL
        AND pub_year BETWEEN 2018 AND 2023 AND pub_quarter BETWEEN 1 AND 4
),
padded AS (
    FROM covered
    UNION ALL
    SELECT class_code, (2018 + n // 4)::INT, (1 + n % 4)::INT, 0, 0
    FROM (SELECT DISTINCT class_code, unnest(range(24)) AS n FROM covered)
),
dense AS (
    SELECT class_code, pub_year, pub_quarter,
        sum(total_score) AS total_score, sum(paper_count)::BIGINT AS paper_count,
        sum(sum(total_score)) OVER (
            PARTITION BY class_code ORDER BY pub_year, pub_quarter
        ) AS cumulative_score
    FROM padded
    GROUP BY class_code, pub_year, pub_quarter
)
