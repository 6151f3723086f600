quarters AS (
    SELECT feed, class_code, pub_year, pub_quarter,
        sum(total_score) AS total_score, sum(paper_count)::BIGINT AS paper_count
    FROM feeds
    WHERE class_code IS NOT NULL AND pub_year IS NOT NULL AND pub_quarter IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT feed, class_code, (2018 + n // 4)::INT AS pub_year, (1 + n % 4)::INT AS pub_quarter
    FROM (SELECT DISTINCT feed, class_code, unnest(range(24)) AS n FROM quarters)
),
sides AS (
    SELECT * REPLACE (last_value(total_score IGNORE NULLS) OVER (
        PARTITION BY class_code ORDER BY pub_year, pub_quarter
    ) AS total_score)
    FROM grid LEFT JOIN quarters USING (feed, class_code, pub_year, pub_quarter)
    WHERE feed = 'existing'
    UNION ALL
    FROM quarters WHERE feed = 'new'
),
accumulated AS (
    SELECT feed, class_code, pub_year, pub_quarter,
        pub_year || '.' || pub_quarter AS period_label, total_score, paper_count,
        CASE WHEN total_score IS NOT NULL THEN sum(total_score) OVER (
            PARTITION BY feed, class_code ORDER BY pub_year, pub_quarter
        ) END AS cumulative_score
    FROM sides
),
merged AS (
    SELECT class_code, pub_year, pub_quarter, period_label,
        coalesce(sum(total_score), 0) AS total_score,
        coalesce(sum(paper_count), 0)::BIGINT AS paper_count,
        coalesce(sum(cumulative_score), 0) AS cumulative_score
    FROM accumulated
    GROUP BY ALL
),
yearly AS (SELECT class_code, pub_year, sum(total_score) AS total_score FROM merged GROUP BY ALL)
