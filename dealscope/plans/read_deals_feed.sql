-- The deal feed with its derived columns.
SELECT *, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
       CAST(floor(epoch_us(messageTime) / 3600000000.0) AS BIGINT) % 24 AS hour,
       concat_ws('-', client, provider) AS client_provider,
       TRY_CAST(storagePricePerEpoch AS DOUBLE) AS price,
       TRY_CAST(providerCollateral AS DOUBLE) AS provider_collateral_double,
       TRY_CAST(clientCollateral AS DOUBLE) AS client_collateral_double,
       CAST(pieceSize AS DOUBLE) AS piece_size_double,
       TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
         * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS lifetime_value
FROM deals
