-- Each provider's 7-day metrics in the newest window closed a minute before the newest deal.
WITH d AS (
    SELECT *, CAST(pieceSize AS DOUBLE) AS size,
           TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
             * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS value
    FROM deals WHERE messageTime IS NOT NULL
), w AS (
    SELECT d.*, make_timestamp((CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) - o) * 86400000000) AS window_start
    FROM d CROSS JOIN range(7) AS r(o)
), m AS (
    SELECT window_start, provider, count(*) AS count, sum(size) AS sum_piece_size, sum(value) AS sum_lifetime_value
    FROM w GROUP BY 1, 2
), cutoff AS (
    SELECT make_timestamp(epoch_us(max(messageTime))) - INTERVAL 1 MINUTE AS t FROM deals
)
SELECT * FROM m
WHERE window_start = (SELECT max(window_start) FROM m WHERE window_start + INTERVAL 7 DAY <= (SELECT t FROM cutoff))
