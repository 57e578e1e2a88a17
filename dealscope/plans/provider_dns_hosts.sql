-- Distinct DNS hosts each provider announces in /dns4/ or /dns6/ addresses.
WITH a AS (
    SELECT miner, unnest(multiaddrsDecoded) AS maddr FROM provider_info
    UNION ALL SELECT miner, unnest(multiaddrs) FROM dht_addrs
)
SELECT DISTINCT miner, regexp_extract(maddr, '^/dns[46]/([^/]*)', 1) AS host
FROM a
WHERE miner IS NOT NULL AND (starts_with(maddr, '/dns4/') OR starts_with(maddr, '/dns6/'))
