WITH
{delivered_trends}
SELECT row_number() OVER (ORDER BY class_code, pub_year, pub_quarter)::INT AS row_no,
    class_code, period_label, total_score, paper_count, cumulative_score
FROM accumulated
WHERE feed = 'new'
QUALIFY row_no <= 10
