-- Every geolocation answer of both sources in one shape, with its UTC date.
SELECT 'geolite2' AS source, epoch, "timestamp", ip, city, long, lat, geolite2 AS raw,
       CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date
FROM geolite2_lookups
UNION ALL
SELECT 'baidu', epoch, "timestamp", ip, city, long, lat, baidu,
       CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE)
FROM baidu_lookups
