-- Hourly mean quality-adjusted power of provider f02121, in time order.
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000.0) AS BIGINT) * 3600000000) AS window_start,
       avg(qualityAdjPower) AS avg_quality_adj_power
FROM power_samples
WHERE miner = 'f02121' AND "timestamp" IS NOT NULL
GROUP BY 1 ORDER BY 1
