-- Deal totals beside power totals per (bridge, day, location), keys from either side.
WITH dt AS (
WITH d AS (
    SELECT provider,
           CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date,
           CAST(pieceSize AS DOUBLE) AS size,
           TRY_CAST(storagePricePerEpoch AS DOUBLE) * CAST(endEpoch - startEpoch AS DOUBLE)
             * CAST(pieceSize AS DOUBLE) / 1e18 / 1024 / 1024 / 1024 AS value
    FROM deals WHERE messageTime IS NOT NULL
), b AS (
    SELECT * FROM region_bridges r
    WHERE version = (SELECT max(version) FROM region_bridges r2 WHERE r2.bridge = r.bridge)
), k AS (
    SELECT unnest(['region', 'csp', 'syn_region', 'syn_csp']) AS bridge
), j AS (
    SELECT k.bridge, d.provider, d.date, coalesce(b.region, 'none') AS region,
           b.numRegions AS n, d.size, d.value
    FROM d CROSS JOIN k LEFT JOIN b ON b.bridge = k.bridge AND b.miner = d.provider
)
SELECT bridge, date, region, count(*) AS deals, count(DISTINCT provider) AS providers,
       sum(CASE WHEN region = 'none' THEN size ELSE size / nullif(n, 0) END) AS piece_size,
       sum(CASE WHEN region = 'none' THEN value ELSE value / nullif(n, 0) END) AS lifetime_value
FROM j
GROUP BY bridge, date, region
), pt AS (
WITH p AS (
    SELECT miner, rawBytePower, qualityAdjPower,
           CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date
    FROM power_samples
    WHERE (rawBytePower > 0 OR qualityAdjPower > 0) AND "timestamp" IS NOT NULL
), b AS (
    SELECT * FROM region_bridges r
    WHERE version = (SELECT max(version) FROM region_bridges r2 WHERE r2.bridge = r.bridge)
), k AS (
    SELECT unnest(['region', 'csp', 'syn_region', 'syn_csp']) AS bridge
), j AS (
    SELECT k.bridge, p.*, coalesce(b.region, 'none') AS region, b.numRegions AS n
    FROM p CROSS JOIN k LEFT JOIN b ON b.bridge = k.bridge AND b.miner = p.miner
), s AS (
    SELECT *, CASE WHEN region = 'none' THEN 1.0::DOUBLE ELSE 1.0::DOUBLE / nullif(n, 0) END AS split_count,
           CASE WHEN region = 'none' THEN rawBytePower ELSE rawBytePower / nullif(n, 0) END AS raw_alloc,
           CASE WHEN region = 'none' THEN qualityAdjPower ELSE qualityAdjPower / nullif(n, 0) END AS qa_alloc
    FROM j
), a AS (
    SELECT bridge, miner, date, region, split_count,
           avg(raw_alloc) AS raw_byte_power, avg(qa_alloc) AS quality_adj_power
    FROM s GROUP BY bridge, miner, date, region, split_count
)
SELECT bridge, date, region, count(miner) AS miners, sum(split_count) AS split_count,
       sum(raw_byte_power) AS raw_byte_power, sum(quality_adj_power) AS quality_adj_power
FROM a
GROUP BY bridge, date, region
)
SELECT coalesce(dt.bridge, pt.bridge) AS bridge, coalesce(dt.date, pt.date) AS date,
       coalesce(dt.region, pt.region) AS region, dt.deals, dt.providers, dt.piece_size,
       dt.lifetime_value, pt.miners, pt.split_count, pt.raw_byte_power, pt.quality_adj_power
FROM dt FULL OUTER JOIN pt
  ON dt.bridge = pt.bridge AND dt.date = pt.date AND dt.region = pt.region
