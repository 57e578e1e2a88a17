-- Addresses of each miner's newest metadata and DHT lookup, flagged by where each was seen.
WITH li AS (
    SELECT miner, arg_max({'epoch': epoch, 'peer_id': peerId, 'addrs': multiaddrsDecoded},
                          ("timestamp", epoch)) AS x
    FROM provider_info GROUP BY miner
), ld AS (
    SELECT miner, arg_max({'epoch': epoch, 'peer_id': peerId, 'addrs': multiaddrs},
                          ("timestamp", epoch)) AS x
    FROM dht_addrs GROUP BY miner
), u AS (
    SELECT miner, x.peer_id AS peer_id, unnest(x.addrs) AS maddr, true AS chain, false AS dht, x.epoch AS epoch FROM li
    UNION ALL
    SELECT miner, x.peer_id, unnest(x.addrs), false, true, x.epoch FROM ld
)
SELECT miner, peer_id, maddr, bool_or(chain) AS chain, bool_or(dht) AS dht, max(epoch) AS epoch
FROM u GROUP BY miner, peer_id, maddr
