WITH
{upserted}
FROM upserted
