{sent},
cells AS (FROM sent),
{kept},
papers AS (FROM kept)
