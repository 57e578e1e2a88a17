-- Power claims with the time their height starts and its UTC date.
SELECT height, miner_id, raw_byte_power, quality_adj_power,
       make_timestamp((1598306400 + 30 * height) * 1000000) AS event_time,
       CAST(make_timestamp((1598306400 + 30 * height) * 1000000) AS DATE) AS date
FROM power_claims
