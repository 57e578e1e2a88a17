-- Records and newest event time per feed and UTC date.
WITH r AS (
    SELECT 'deals' AS feed, make_timestamp(epoch_us(messageTime)) AS t FROM deals
    UNION ALL SELECT 'power_samples' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM power_samples
    UNION ALL SELECT 'asks' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM asks
    UNION ALL SELECT 'provider_info' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM provider_info
    UNION ALL SELECT 'dht_addrs' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM dht_addrs
    UNION ALL SELECT 'multiaddr_ips' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM multiaddr_ips
    UNION ALL SELECT 'geolite2_lookups' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM geolite2_lookups
    UNION ALL SELECT 'baidu_lookups' AS feed, make_timestamp(epoch_us("timestamp")) AS t FROM baidu_lookups
)
SELECT feed, CAST(t AS DATE) AS date, count(*) AS records, max(t) AS newest_time
FROM r GROUP BY ALL
