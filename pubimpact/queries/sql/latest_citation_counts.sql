WITH
{lookup_counts}
SELECT doi,
    any_value(cited ORDER BY fetched_at DESC, lookup_id DESC) AS citation_count,
    max(fetched_at) FILTER (cited IS NOT NULL) AS fetched_at,
    count(*) AS lookups,
    count(*) - count(cited) AS failures
FROM counts
GROUP BY doi
HAVING count(cited) > 0
