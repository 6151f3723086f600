WITH
{delivered_trends}
FROM yearly
