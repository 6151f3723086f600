WITH
{zero_filled}
FROM dense
