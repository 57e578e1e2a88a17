-- Each deal once, with the midnight up to which the load that brought it went.
SELECT DISTINCT ON (dealId) 240 + 2880 * CAST(ceil((messageHeight - 240) / 2880.0) AS BIGINT) AS load_height, *
FROM deals WHERE dealId IS NOT NULL AND messageHeight IS NOT NULL
ORDER BY dealId, messageHeight
