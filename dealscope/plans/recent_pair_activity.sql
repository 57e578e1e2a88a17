-- Hourly count and mean size per pair and verified flag on the 14 newest dates with deals.
WITH d AS (
    SELECT *, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date, concat_ws('-', client, provider) AS pair
    FROM deals WHERE messageTime IS NOT NULL
), dates AS (
    SELECT DISTINCT date FROM d ORDER BY date DESC LIMIT 14
)
SELECT make_timestamp(CAST(floor(epoch_us(messageTime) / 3600000000.0) AS BIGINT) * 3600000000) AS window_start,
       pair, split_part(pair, '-', 1) AS client,
       CASE WHEN strpos(pair, '-') > 0 THEN substr(pair, strpos(pair, '-') + 1) END AS provider,
       verifiedDeal AS verified_deal, count(*) AS count, avg(CAST(pieceSize AS DOUBLE)) AS mean_piece_size
FROM d WHERE date IN (SELECT date FROM dates)
GROUP BY 1, 2, 5
