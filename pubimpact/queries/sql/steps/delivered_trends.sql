feeds AS (FROM series_rows),
{trends}
