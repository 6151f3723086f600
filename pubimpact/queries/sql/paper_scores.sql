WITH
{landed_papers},
{scored}
SELECT batch, paper_id, max_citations, max_refs, max_authors, score::DOUBLE AS score FROM scored
