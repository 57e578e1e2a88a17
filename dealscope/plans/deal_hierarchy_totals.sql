-- Daily allocated size and value of every region and all regions above it.
WITH RECURSIVE newest AS (
    SELECT DISTINCT bridge, code, parent FROM region_hierarchy h
    WHERE version = (SELECT max(version) FROM region_hierarchy h2 WHERE h2.bridge = h.bridge)
), above AS (
    SELECT bridge, code, code AS reached FROM newest WHERE code IS NOT NULL
    UNION
    SELECT a.bridge, a.code, n.parent FROM above a JOIN newest n ON n.bridge = a.bridge AND n.code = a.reached
    WHERE n.parent IS NOT NULL
), splits AS (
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
    SELECT bridge, provider, date, region, count(*) AS count,
           sum(size) AS sum_piece_size, sum(value) AS sum_lifetime_value,
           sum(CASE WHEN region = 'none' THEN size ELSE size / nullif(n, 0) END) AS piece_size,
           sum(CASE WHEN region = 'none' THEN value ELSE value / nullif(n, 0) END) AS lifetime_value
    FROM j
    GROUP BY bridge, provider, date, region
)
SELECT s.bridge, date, coalesce(reached, region) AS code, count(DISTINCT provider) AS providers,
       sum(piece_size) AS piece_size, sum(lifetime_value) AS lifetime_value
FROM splits s LEFT JOIN above a ON a.bridge = replace(s.bridge, 'syn_', '') AND a.code = s.region
GROUP BY ALL
