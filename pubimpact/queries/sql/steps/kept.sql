{typed},
kept AS (
    SELECT batch, paper_id, public_date, source_weight,
        author_count, citation_count, ref_count, classes
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY batch, paper_id
        ORDER BY citation_count DESC, ref_count DESC, author_count DESC, public_date DESC,
            source_weight DESC, array_to_string(classes, ',') DESC
    ) = 1
)
