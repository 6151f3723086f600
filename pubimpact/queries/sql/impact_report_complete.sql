WITH
{corpus_papers},
{scored}
SELECT class_code, year(public_date)::INT AS pub_year, quarter(public_date)::INT AS pub_quarter,
    sum(score)::DOUBLE AS total_score, count(*) AS paper_count
FROM (SELECT *, unnest(classes) AS class_code FROM scored WHERE complete)
GROUP BY ALL
