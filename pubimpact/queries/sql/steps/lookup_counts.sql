replies AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(response_body)
        THEN response_body ->> '$."search-results".entry[0]."citedby-count"' END AS answer
    FROM citation_lookups
),
counts AS (
    SELECT *, try_cast(regexp_extract(answer, '^ *(\d+) *$', 1) AS INT) AS cited FROM replies
)
