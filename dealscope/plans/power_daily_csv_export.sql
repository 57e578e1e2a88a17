-- Daily provider power for a four-column SQL table.
SELECT CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
       miner AS provider, avg(rawBytePower) AS raw_byte_power, avg(qualityAdjPower) AS quality_adj_power
FROM power_samples
WHERE "timestamp" IS NOT NULL AND starts_with(miner, 'f')
GROUP BY 1, 2
