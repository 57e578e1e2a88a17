-- The quote feed with its date and numeric prices.
SELECT *, CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date, TRY_CAST(price AS DOUBLE) AS price_double,
       TRY_CAST(verifiedPrice AS DOUBLE) AS verified_price_double
FROM asks
