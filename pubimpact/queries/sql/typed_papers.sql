WITH
{landed_papers}
SELECT batch, * EXCLUDE (batch),
    year(public_date)::INT AS pub_year, quarter(public_date)::INT AS pub_quarter
FROM typed
