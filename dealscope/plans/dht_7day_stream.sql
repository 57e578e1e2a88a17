-- Sliding 7-day DHT counts closed a minute before the newest lookup, as a stream appends them.
WITH w AS (
    SELECT d.miner, make_timestamp((CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) - o) * 86400000000) AS window_start
    FROM dht_addrs d CROSS JOIN range(7) AS r(o) WHERE "timestamp" IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, miner, count(*) AS count
FROM w
WHERE window_start + INTERVAL 7 DAY <= (SELECT make_timestamp(epoch_us(max("timestamp"))) - INTERVAL 1 MINUTE FROM dht_addrs)
GROUP BY window_start, miner
