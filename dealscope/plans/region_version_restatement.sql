-- Daily regional deal totals under every bridge version, beside the version before.
WITH d AS (
    SELECT provider, CAST(pieceSize AS DOUBLE) AS size,
           CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date
    FROM deals WHERE messageTime IS NOT NULL
), v AS (
    SELECT bridge, version, lag(version) OVER (PARTITION BY bridge ORDER BY version) AS previous
    FROM (SELECT DISTINCT bridge, version FROM region_bridges)
), j AS (
    SELECT v.bridge, v.version, date, provider, coalesce(region, 'none') AS region,
           CASE WHEN region IS NULL THEN size ELSE size / nullif(numRegions, 0) END AS size
    FROM d CROSS JOIN v LEFT JOIN region_bridges b
      ON b.bridge = v.bridge AND b.version = v.version AND b.miner = d.provider
), t AS (
    SELECT bridge, version, date, region, count(*) AS deals, count(DISTINCT provider) AS providers,
           sum(size) AS piece_size FROM j GROUP BY ALL
), k AS (
    SELECT bridge, version, date, region FROM t
    UNION
    SELECT v.bridge, v.version, date, region FROM t JOIN v ON v.bridge = t.bridge AND v.previous = t.version
)
SELECT k.bridge, k.version, k.date, k.region, t.deals, t.providers, t.piece_size,
       p.piece_size AS previous_piece_size
FROM k JOIN v ON v.bridge = k.bridge AND v.version = k.version
LEFT JOIN t ON t.bridge = k.bridge AND t.version = k.version AND t.date = k.date AND t.region = k.region
LEFT JOIN t p ON p.bridge = k.bridge AND p.version = v.previous AND p.date = k.date AND p.region = k.region
