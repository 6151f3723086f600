typed AS (
    SELECT
        * EXCLUDE (public_date, source_weight, author_count, citation_count, ref_count, class_list),
        CASE WHEN regexp_full_match(public_date, '\d\d?/\d\d?/\d{4}')
            AND NOT ends_with(public_date, '0000')
            THEN try_strptime(public_date, '%d/%m/%Y')::DATE END AS public_date,
        CASE WHEN regexp_full_match(source_weight, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(source_weight AS DOUBLE) END AS source_weight,
        try_cast(regexp_extract(author_count, '^ *(\d+) *$', 1) AS INT) AS author_count,
        try_cast(regexp_extract(citation_count, '^ *(\d+) *$', 1) AS INT) AS citation_count,
        try_cast(regexp_extract(ref_count, '^ *(\d+) *$', 1) AS INT) AS ref_count,
        regexp_split_to_array(regexp_replace(class_list, '[\[\]''"]', '', 'g'), ',\s*') AS classes
    FROM cells
)
