cells AS (SELECT * REPLACE ('' AS batch), public_date IS NOT NULL AS has_date FROM paper_rows),
{typed},
papers AS (
    SELECT *, has_date AND classes IS NOT NULL
        AND source_weight + author_count + citation_count + ref_count IS NOT NULL AS complete
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY paper_id
        ORDER BY citation_count DESC, ref_count DESC, author_count DESC, public_date DESC,
            source_weight DESC, array_to_string(classes, ',') DESC, has_date DESC
    ) = 1
)
