-- Daily provider metrics by verified flag without the window, dates starting with '2'.
WITH d AS (
    SELECT *, TRY_CAST(storagePricePerEpoch AS DOUBLE) AS price, CAST(pieceSize AS DOUBLE) AS size,
           TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
             * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS value,
           concat_ws('-', client, provider) AS pair, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date
    FROM deals WHERE messageTime IS NOT NULL
)
SELECT date, provider, verifiedDeal AS verified_deal, count(*) AS count,
       sum(size) AS sum_piece_size, avg(size) AS avg_piece_size, min(size) AS min_piece_size,
       max(size) AS max_piece_size, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, sum(value) AS sum_lifetime_value, avg(value) AS avg_lifetime_value,
       min(value) AS min_lifetime_value, max(value) AS max_lifetime_value,
       count(DISTINCT label) AS approx_labels, count(DISTINCT provider) AS approx_providers,
       count(DISTINCT client) AS approx_clients, count(DISTINCT pair) AS approx_pairs
FROM d WHERE starts_with(strftime(date, '%Y-%m-%d'), '2')
GROUP BY date, provider, verifiedDeal
