cells AS (FROM paper_rows),
{kept},
papers AS (FROM kept)
