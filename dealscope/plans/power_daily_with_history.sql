-- Mean live power per miner and UTC day; where there is none, the claimed power of that midnight.
WITH live AS (
WITH w AS (
    SELECT *, make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS window_start
    FROM power_samples WHERE "timestamp" IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, CAST(window_start AS DATE) AS date,
       miner, avg(rawBytePower) AS avg_raw_byte_power, avg(qualityAdjPower) AS avg_quality_adj_power
FROM w GROUP BY window_start, miner
), history AS (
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
), flagged AS (
    SELECT *, lag(k) OVER w AS pk, lag(s) OVER w AS ps FROM dense
    WINDOW w AS (PARTITION BY miner_id ORDER BY k)
)
SELECT 240 + 2880 * k AS epoch, make_timestamp((1598306400 + 30 * (240 + 2880 * k)) * 1000000) AS "timestamp",
       miner_id AS miner, s.r AS raw_byte_power, s.q AS quality_adj_power
FROM flagged
WHERE CASE WHEN pk = k - 1 THEN NOT (s.r = 0 AND s.q = 0 AND ps.r = 0 AND ps.q = 0)
           ELSE (s.r > 0 OR s.q > 0) END
)
SELECT coalesce(l.miner, h.miner) AS miner, coalesce(l.date, CAST(h."timestamp" AS DATE)) AS date,
       CASE WHEN l.miner IS NULL THEN h.raw_byte_power ELSE l.avg_raw_byte_power END AS avg_raw_byte_power,
       CASE WHEN l.miner IS NULL THEN h.quality_adj_power ELSE l.avg_quality_adj_power END AS avg_quality_adj_power,
       CASE WHEN l.miner IS NULL THEN 'history' ELSE 'live' END AS source
FROM live l FULL JOIN history h ON l.miner = h.miner AND l.date = CAST(h."timestamp" AS DATE)
