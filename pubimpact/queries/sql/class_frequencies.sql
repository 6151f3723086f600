WITH
{corpus_papers}
SELECT class_code, count(*) AS entry_count, count(DISTINCT paper_id) AS paper_count
FROM (SELECT paper_id, unnest(classes) AS class_code FROM papers)
GROUP BY ALL
