-- Enriched raw deals with an event time, repeats kept.
SELECT dealId, messageTime, pieceCid, pieceSize, verifiedDeal, client, provider, label,
       startEpoch, endEpoch, storagePricePerEpoch, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
       TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
         * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS lifetime_value
FROM deals WHERE messageTime IS NOT NULL
