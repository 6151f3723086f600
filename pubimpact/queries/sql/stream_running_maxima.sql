WITH
{sent_papers},
peaks AS (
    SELECT batch, count(*) AS sent_papers, max(citation_count) AS max_citations,
        max(ref_count) AS max_refs, max(author_count) AS max_authors
    FROM typed
    GROUP BY ALL
)
SELECT peaks.*, greatest(
    min(msg_offset) FILTER (citation_count = max_citations),
    min(msg_offset) FILTER (ref_count = max_refs),
    min(msg_offset) FILTER (author_count = max_authors)
) AS last_raised_offset
FROM peaks JOIN typed USING (batch)
GROUP BY ALL
