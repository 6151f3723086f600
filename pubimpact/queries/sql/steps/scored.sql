scaled AS (
    SELECT *,
        max(citation_count) OVER whole_batch AS max_citations,
        max(ref_count) OVER whole_batch AS max_refs,
        max(author_count) OVER whole_batch AS max_authors
    FROM papers
    WINDOW whole_batch AS (PARTITION BY batch)
),
scored AS (
    -- Going through text rounds the shortest decimal form of the double, half up.
    SELECT *, (source_weight * (
        0.4::DOUBLE * (citation_count / nullif(max_citations, 0) * 10)
        + 0.2::DOUBLE * (ref_count / nullif(max_refs, 0) * 10)
        + 0.1::DOUBLE * (author_count / nullif(max_authors, 0) * 10)
    ))::VARCHAR::DECIMAL(38, 24)::DECIMAL(18, 4) AS score
    FROM scaled
)
