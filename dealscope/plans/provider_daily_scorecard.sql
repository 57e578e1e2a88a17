-- Deals beside mean power per (provider, UTC day), keys from either side.
WITH d AS (
    SELECT provider, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
           count(*) AS deals, sum(CAST(pieceSize AS DOUBLE)) AS sum_piece_size
    FROM deals WHERE messageTime IS NOT NULL GROUP BY 1, 2
), p AS (
    SELECT miner, CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
           avg(rawBytePower) AS avg_raw_byte_power, avg(qualityAdjPower) AS avg_quality_adj_power
    FROM power_samples WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(d.provider, p.miner) AS provider, coalesce(d.date, p.date) AS date, d.deals,
       d.sum_piece_size, p.avg_raw_byte_power, p.avg_quality_adj_power
FROM d FULL OUTER JOIN p ON d.provider = p.miner AND d.date = p.date
