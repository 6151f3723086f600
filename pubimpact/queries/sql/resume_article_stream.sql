WITH
{sent_papers}
SELECT * EXCLUDE (topic, batch) FROM typed WHERE topic = 'papers-articles'
