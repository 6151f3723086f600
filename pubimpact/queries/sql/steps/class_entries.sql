{landed_papers},
{scored},
entries AS (
    SELECT *, year(public_date)::INT AS pub_year, unnest(list_distinct(classes)) AS class_code
    FROM scored
)
