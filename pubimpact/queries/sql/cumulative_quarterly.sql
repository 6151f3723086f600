WITH
{delivered_trends}
SELECT * EXCLUDE (feed), pub_year * 10 + pub_quarter AS period_key
FROM accumulated
WHERE feed = 'new'
