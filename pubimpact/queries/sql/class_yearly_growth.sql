WITH
{delivered_trends}
SELECT this.*,
    this.total_score / nullif(sum(this.total_score) OVER same_year, 0) AS year_share,
    previous.total_score AS previous_score,
    this.total_score / nullif(previous.total_score, 0) AS growth_factor
FROM yearly AS this
LEFT JOIN yearly AS previous
    ON previous.class_code = this.class_code AND previous.pub_year = this.pub_year - 1
WINDOW same_year AS (PARTITION BY this.pub_year)
