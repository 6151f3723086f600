WITH
{class_entries}
SELECT class_code, pub_year,
    row_number() OVER (
        PARTITION BY class_code, pub_year ORDER BY score DESC, paper_id, batch
    )::INT AS place,
    batch, paper_id, score::DOUBLE AS score, citation_count
FROM entries
WHERE score IS NOT NULL AND pub_year IS NOT NULL
QUALIFY place <= 10
