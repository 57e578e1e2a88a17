-- The newest 14 rows of daily deal metrics by verified flag, oldest first.
WITH g AS (
    SELECT make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS window_start,
           verifiedDeal AS verified_deal, count(*) AS count, sum(CAST(pieceSize AS DOUBLE)) AS sum_piece_size
    FROM deals WHERE messageTime IS NOT NULL GROUP BY 1, 2
), last AS (
    SELECT * FROM g ORDER BY window_start DESC, verified_deal DESC NULLS LAST LIMIT 14
)
SELECT * FROM last ORDER BY window_start ASC, verified_deal ASC NULLS FIRST
