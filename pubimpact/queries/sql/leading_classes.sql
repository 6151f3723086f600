WITH
{zero_filled},
placed AS (
    SELECT pub_year, pub_quarter,
        row_number() OVER (
            PARTITION BY pub_year, pub_quarter ORDER BY round(cumulative_score, 4) DESC, class_code
        )::INT AS place,
        class_code, round(cumulative_score, 4) AS cumulative_score
    FROM dense
)
SELECT *, lag(place::BIGINT) OVER in_time AS previous_place
FROM placed
WINDOW in_time AS (PARTITION BY class_code ORDER BY pub_year, pub_quarter)
QUALIFY place <= 10
