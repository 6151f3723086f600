WITH
{lookup_counts},
days AS (
    SELECT doi, fetched_at::DATE AS valid_from,
        first(cited ORDER BY fetched_at DESC, lookup_id DESC) AS citation_count
    FROM counts
    WHERE cited IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *,
        citation_count - lag(citation_count) OVER (PARTITION BY doi ORDER BY valid_from) AS change
    FROM days
)
SELECT doi, valid_from,
    lead(valid_from) OVER (PARTITION BY doi ORDER BY valid_from) AS valid_until,
    citation_count, change
FROM changes
WHERE change IS DISTINCT FROM 0
