-- Hourly deal windows closed a minute before the newest deal, as a stream appends them.
WITH w AS (
    SELECT make_timestamp(CAST(floor(epoch_us(messageTime) / 3600000000.0) AS BIGINT) * 3600000000) AS window_start,
           CAST(pieceSize AS DOUBLE) AS size,
           TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
             * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS value
    FROM deals WHERE messageTime IS NOT NULL
)
SELECT window_start, count(*) AS count, sum(size) AS sum_piece_size, sum(value) AS sum_lifetime_value
FROM w
WHERE window_start + INTERVAL 1 HOUR <= (SELECT make_timestamp(epoch_us(max(messageTime))) - INTERVAL 1 MINUTE FROM deals)
GROUP BY window_start
