-- The power change log without its state root; rows without a height skipped.
SELECT height, miner_id AS miner, raw_byte_power, quality_adj_power
FROM power_claims WHERE height IS NOT NULL
