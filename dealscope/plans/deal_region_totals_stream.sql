-- Regional deal totals once a stream has consumed the whole deal feed, open day included.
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
ORDER BY bridge, date, region
