-- Hours of each date as lists: in total, by verified flag and per client name.
WITH d AS (
    SELECT make_timestamp(CAST(floor(epoch_us(messageTime) / 3600000000.0) AS BIGINT) * 3600000000) AS window_start,
           verifiedDeal, client, CAST(pieceSize AS DOUBLE) AS size
    FROM deals WHERE messageTime IS NOT NULL
), h AS (
    SELECT 'hourly-totals' AS series, NULL AS client_name, window_start, NULL::BOOLEAN AS verified_deal,
           count(*) AS count, sum(size) AS sum_piece_size FROM d GROUP BY ALL
    UNION ALL
    SELECT 'hourly-totals-verified', NULL, window_start, verifiedDeal, count(*), sum(size) FROM d GROUP BY ALL
    UNION ALL
    SELECT 'named-clients', clientName, window_start, NULL, count(*), sum(size)
    FROM d JOIN client_names ON client = address GROUP BY ALL
)
SELECT series, client_name, CAST(window_start AS DATE) AS date,
       list({'window_start': window_start, 'verified_deal': verified_deal, 'count': count,
             'sum_piece_size': sum_piece_size} ORDER BY window_start, verified_deal NULLS FIRST) AS hours
FROM h GROUP BY ALL
