WITH
{corpus_papers}
SELECT
    (SELECT count(*) FROM paper_rows) AS row_count,
    count(*) AS paper_count,
    (SELECT count(DISTINCT code) FROM (SELECT unnest(classes) AS code FROM papers)) AS class_count,
    coalesce(sum(len(classes)) FILTER (complete), 0)::BIGINT AS complete_entries,
    max(citation_count) AS max_citations,
    max(ref_count) AS max_refs,
    max(author_count) AS max_authors
FROM papers
