-- Places of providers' latest IPs with country-and-province codes.
WITH geo AS (
    SELECT ip, unnest(arg_max({'country': country, 'state_province': subdiv1, 'city': city, 'long': long, 'lat': lat},
                              ("timestamp", epoch)))
    FROM geolite2_lookups GROUP BY ip
), places AS (
    SELECT DISTINCT miner, country || coalesce('-' || state_province, '') AS region, country,
           state_province, city, long, lat
    FROM multiaddr_ips JOIN geo USING (ip) WHERE country IS NOT NULL
)
SELECT *, CAST((SELECT count(DISTINCT region) FROM places q WHERE q.miner = p.miner) AS SMALLINT) AS num_regions
FROM places p
