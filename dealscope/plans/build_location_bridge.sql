-- Provider-to-country bridge from latest IPs and their latest GeoLite2 answers.
WITH ips AS (
    SELECT DISTINCT miner, ip FROM multiaddr_ips
), geo AS (
    SELECT ip, arg_max({'country': country}, ("timestamp", epoch)).country AS country
    FROM geolite2_lookups GROUP BY ip
), pairs AS (
    SELECT DISTINCT miner, country AS region FROM ips JOIN geo USING (ip) WHERE country IS NOT NULL
)
SELECT miner, region, CAST(count(*) OVER (PARTITION BY miner) AS SMALLINT) AS num_regions FROM pairs
