-- Resolved address IPs that are new, or newer than the newest published sighting.
WITH li AS (
    SELECT miner, arg_max({'epoch': epoch, 'peer_id': peerId, 'addrs': multiaddrsDecoded, 'dns': dnsLookups},
                          ("timestamp", epoch)) AS x
    FROM provider_info GROUP BY miner
), ld AS (
    SELECT miner, arg_max({'epoch': epoch, 'peer_id': peerId, 'addrs': multiaddrs, 'dns': dnsLookups},
                          ("timestamp", epoch)) AS x
    FROM dht_addrs GROUP BY miner
), u AS (
    SELECT miner, x.peer_id AS peer_id, unnest(x.addrs) AS maddr, true AS chain, false AS dht, x.epoch AS epoch FROM li
    UNION ALL
    SELECT miner, x.peer_id, unnest(x.addrs), false, true, x.epoch FROM ld
), c AS (
    SELECT miner, peer_id, maddr, bool_or(chain) AS chain, bool_or(dht) AS dht, max(epoch) AS epoch
    FROM u GROUP BY miner, peer_id, maddr
), hosts AS (
    SELECT miner, unnest(map_keys(x.dns)) AS host, unnest(map_values(x.dns)) AS answers FROM li
    UNION ALL
    SELECT miner, unnest(map_keys(x.dns)), unnest(map_values(x.dns)) FROM ld
), answers AS (
    SELECT DISTINCT miner, host, json_extract_string(a, '$.address') AS ip
    FROM (SELECT miner, host, unnest(answers) AS a FROM hosts)
    WHERE json_extract_string(a, '$.address') IS NOT NULL
), lit AS (
    SELECT miner, maddr, peer_id, regexp_extract(maddr, '^/ip[46]/([^/]+)', 1) AS ip, chain, dht, epoch
    FROM c WHERE regexp_extract(maddr, '^/ip[46]/([^/]+)', 1) <> ''
), dns AS (
    SELECT c.miner, c.maddr, c.peer_id, a.ip, c.chain, c.dht, c.epoch
    FROM c JOIN answers a ON a.miner = c.miner
     AND a.host = regexp_extract(c.maddr, '^/dns[46]/([^/]*)', 1)
    WHERE starts_with(c.maddr, '/dns4/') OR starts_with(c.maddr, '/dns6/')
), resolved AS (
    SELECT DISTINCT * FROM (SELECT * FROM lit UNION ALL SELECT * FROM dns)
), published AS (
    SELECT miner, maddr, peerId AS peer_id, ip, max(epoch) AS epoch
    FROM (SELECT miner, maddr, peerId, ip, arg_max(epoch, ("timestamp", epoch)) AS epoch
          FROM multiaddr_ips GROUP BY miner, maddr, peerId, ip)
    GROUP BY 1, 2, 3, 4
)
SELECT r.* FROM resolved r
LEFT JOIN published p
  ON r.miner IS NOT DISTINCT FROM p.miner AND r.maddr IS NOT DISTINCT FROM p.maddr
 AND r.peer_id IS NOT DISTINCT FROM p.peer_id AND r.ip IS NOT DISTINCT FROM p.ip
WHERE p.epoch IS NULL OR r.epoch > p.epoch
