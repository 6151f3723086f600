WITH
cells AS (
    SELECT *, [public_date, source_weight, author_count, citation_count, ref_count] AS written
    FROM paper_rows
),
{typed},
checked AS (
    SELECT batch, paper_id,
        unnest(['public_date', 'source_weight', 'author_count', 'citation_count', 'ref_count'])
            AS field_name,
        unnest(written) AS cell,
        unnest([public_date IS NULL, source_weight IS NULL, author_count IS NULL,
            citation_count IS NULL, ref_count IS NULL]) AS faulty
    FROM typed
),
counted AS (SELECT *, count(*) OVER (PARTITION BY batch, field_name, cell) AS uses FROM checked)
SELECT batch, field_name, count(*) AS row_count,
    count(*) - count(cell) AS blank_count,
    count(cell) FILTER (faulty) AS unreadable_count,
    count(DISTINCT paper_id) FILTER (faulty) AS affected_papers,
    any_value(cell ORDER BY uses DESC, cell) FILTER (faulty) AS commonest_unreadable
FROM counted
GROUP BY ALL
