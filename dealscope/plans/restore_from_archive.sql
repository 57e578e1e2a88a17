-- Latest state per miner from the scans of the newest 23040 epochs.
WITH newest AS (
    SELECT max(epoch) - 23040 AS cut FROM (
        SELECT epoch FROM power_samples UNION ALL SELECT epoch FROM asks UNION ALL SELECT epoch FROM provider_info
        UNION ALL SELECT epoch FROM dht_addrs UNION ALL SELECT epoch FROM multiaddr_ips)
), p AS (
    SELECT miner, arg_max({'e': epoch, 'r': rawBytePower, 'q': qualityAdjPower}, ("timestamp", epoch)) AS x,
           max(qualityAdjPower) AS most FROM power_samples WHERE epoch >= (SELECT cut FROM newest) GROUP BY miner
), a AS (
    SELECT miner, arg_max({'e': epoch, 'p': price}, ("timestamp", epoch)) AS x
    FROM asks WHERE epoch >= (SELECT cut FROM newest) GROUP BY miner
), i AS (
    SELECT miner, arg_max({'e': epoch, 's': sectorSize}, ("timestamp", epoch)) AS x
    FROM provider_info WHERE epoch >= (SELECT cut FROM newest) GROUP BY miner
), d AS (
    SELECT miner, max(epoch) AS e FROM dht_addrs WHERE epoch >= (SELECT cut FROM newest) GROUP BY miner
), m AS (
    SELECT miner, count(*) AS n FROM (
        SELECT DISTINCT miner, maddr, peerId, ip FROM multiaddr_ips WHERE epoch >= (SELECT cut FROM newest)) GROUP BY miner
), miners AS (
    SELECT miner FROM p UNION SELECT miner FROM a UNION SELECT miner FROM i UNION SELECT miner FROM d UNION SELECT miner FROM m
)
SELECT miner, p.x.e AS power_epoch, p.x.r AS raw_byte_power, p.x.q AS quality_adj_power, p.most AS max_quality_adj_power,
       a.x.e AS ask_epoch, a.x.p AS price, i.x.e AS info_epoch, i.x.s AS sector_size, d.e AS dht_epoch, m.n AS addresses
FROM miners LEFT JOIN p USING (miner) LEFT JOIN a USING (miner) LEFT JOIN i USING (miner) LEFT JOIN d USING (miner)
LEFT JOIN m USING (miner)
