-- Scan files (feed, epoch) of the newest 23040 epochs across the five scan feeds.
WITH s AS (
    SELECT 'power_samples' AS feed, epoch FROM power_samples
    UNION ALL SELECT 'asks', epoch FROM asks
    UNION ALL SELECT 'provider_info', epoch FROM provider_info
    UNION ALL SELECT 'dht_addrs', epoch FROM dht_addrs
    UNION ALL SELECT 'multiaddr_ips', epoch FROM multiaddr_ips
)
SELECT feed, epoch, count(*) AS rows FROM s
WHERE epoch >= (SELECT max(epoch) FROM s) - 23040
GROUP BY feed, epoch ORDER BY epoch, feed
