-- Latest power per miner once a stream has consumed the whole feed.
SELECT miner,
       arg_max(epoch, ("timestamp", epoch)) AS epoch,
       arg_max("timestamp", ("timestamp", epoch)) AS "timestamp",
       arg_max({'v': rawBytePower}, ("timestamp", epoch)).v AS raw_byte_power,
       arg_max({'v': qualityAdjPower}, ("timestamp", epoch)).v AS quality_adj_power,
       max(rawBytePower) AS max_raw_byte_power, max(qualityAdjPower) AS max_quality_adj_power
FROM power_samples
GROUP BY miner
