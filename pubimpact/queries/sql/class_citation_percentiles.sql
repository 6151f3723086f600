WITH
{class_entries}
SELECT batch, paper_id, class_code, pub_year, citation_count,
    (rank() OVER (peers ORDER BY citation_count) - 1) / count(*) OVER peers AS share_below,
    citation_count / nullif(avg(citation_count) OVER peers, 0) AS relative_citations
FROM entries
WHERE citation_count IS NOT NULL AND pub_year IS NOT NULL
WINDOW peers AS (PARTITION BY class_code, pub_year)
