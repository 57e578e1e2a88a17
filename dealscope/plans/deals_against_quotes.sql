-- Each deal's price and size beside its provider's newest quote at that height.
WITH d AS (
    SELECT DISTINCT ON (dealId) * FROM deals WHERE dealId IS NOT NULL
), q AS (
    SELECT DISTINCT ON (miner, epoch) miner, epoch, price, verifiedPrice, minPieceSize, maxPieceSize
    FROM asks WHERE error IS NULL
    ORDER BY miner, epoch, price NULLS FIRST, verifiedPrice NULLS FIRST, minPieceSize NULLS FIRST, maxPieceSize NULLS FIRST
), r AS (
    SELECT d.*, q.epoch AS quote_epoch, minPieceSize, maxPieceSize,
           TRY_CAST(CASE WHEN verifiedDeal THEN verifiedPrice ELSE price END AS DOUBLE) AS quoted_price,
           TRY_CAST(storagePricePerEpoch AS DOUBLE) AS paid_price
    FROM d ASOF LEFT JOIN q ON d.provider = q.miner AND d.messageHeight >= q.epoch
)
SELECT dealId AS deal_id, provider, client, verifiedDeal AS verified_deal, quote_epoch, quoted_price, paid_price,
       paid_price - quoted_price AS price_gap,
       CASE WHEN pieceSize IS NOT NULL AND minPieceSize IS NOT NULL AND maxPieceSize IS NOT NULL
            THEN pieceSize BETWEEN minPieceSize AND maxPieceSize END AS size_accepted
FROM r
