-- Per provider: distinct IPs, located IPs, and sorted countries and cities of its latest IPs.
WITH ips AS (
    SELECT DISTINCT miner, ip FROM multiaddr_ips
), geo AS (
    SELECT ip, arg_max({'country': country, 'city': city}, ("timestamp", epoch)) AS x
    FROM geolite2_lookups GROUP BY ip
)
SELECT miner, count(DISTINCT ips.ip) AS ips,
       count(DISTINCT CASE WHEN x.country IS NOT NULL THEN ips.ip END) AS located,
       coalesce(list_sort(list_distinct(list(x.country))), []) AS countries,
       coalesce(list_sort(list_distinct(list(x.city))), []) AS cities
FROM ips LEFT JOIN geo USING (ip)
GROUP BY miner
