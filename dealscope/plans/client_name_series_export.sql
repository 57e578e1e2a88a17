-- Per client name, its daily (date, count, size) series in date order.
WITH d AS (
    SELECT client_names.clientName AS client_name, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date, count(*) AS count,
           sum(CAST(pieceSize AS DOUBLE)) AS sum_piece_size
    FROM deals JOIN client_names ON deals.client = client_names.address
    WHERE messageTime IS NOT NULL GROUP BY 1, 2
)
SELECT client_name, list({'date': date, 'count': count, 'sum_piece_size': sum_piece_size} ORDER BY date) AS series
FROM d GROUP BY client_name
