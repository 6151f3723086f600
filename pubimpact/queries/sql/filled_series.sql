WITH
{delivered_trends}
SELECT * EXCLUDE (feed) FROM accumulated WHERE feed = 'existing'
