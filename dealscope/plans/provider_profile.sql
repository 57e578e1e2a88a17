-- Latest power, quote and metadata side by side per provider.
WITH p AS (
    SELECT miner, arg_max({'r': rawBytePower, 'q': qualityAdjPower}, ("timestamp", epoch)) AS x
    FROM power_samples WHERE miner IS NOT NULL GROUP BY miner
), a AS (
    SELECT miner, arg_max({'price': price, 'error': error}, ("timestamp", epoch)) AS x
    FROM asks WHERE miner IS NOT NULL GROUP BY miner
), i AS (
    SELECT miner, arg_max({'s': sectorSize, 'p': peerId}, ("timestamp", epoch)) AS x
    FROM provider_info WHERE miner IS NOT NULL GROUP BY miner
), m AS (
    SELECT miner FROM p UNION SELECT miner FROM a UNION SELECT miner FROM i
)
SELECT m.miner, p.x.r AS raw_byte_power, p.x.q AS quality_adj_power, a.x.price AS price,
       a.x.error AS error, i.x.s AS sector_size, i.x.p AS peer_id
FROM m LEFT JOIN p USING (miner) LEFT JOIN a USING (miner) LEFT JOIN i USING (miner)
