-- The Baidu lookup feed stamped with its UTC date.
SELECT *, CAST(make_timestamp(CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date FROM baidu_lookups
