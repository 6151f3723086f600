WITH
{delivered_trends}
FROM merged
