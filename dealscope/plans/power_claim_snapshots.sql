-- Each provider's claim state at every UTC midnight boundary (epoch 240 + 2880 k).
WITH c AS (
    SELECT *, row_number() OVER () AS line,
           greatest(0, CAST(ceil((height - 240) / 2880.0) AS BIGINT)) AS k
    FROM power_claims
), last_k AS (
    SELECT max(k) AS kmax FROM c
), per_day AS (
    SELECT miner_id, k, arg_max({'r': raw_byte_power, 'q': quality_adj_power}, (height, line)) AS s
    FROM c GROUP BY miner_id, k
), ranges AS (
    SELECT miner_id, k, s, coalesce(lead(k) OVER (PARTITION BY miner_id ORDER BY k) - 1,
                                    (SELECT kmax FROM last_k)) AS until
    FROM per_day
), dense AS (
    SELECT miner_id, s, unnest(range(k, until + 1)) AS k FROM ranges
)
SELECT 240 + 2880 * k AS epoch, make_timestamp((1598306400 + 30 * (240 + 2880 * k)) * 1000000) AS "timestamp",
       miner_id AS miner, s.r AS raw_byte_power, s.q AS quality_adj_power
FROM dense
