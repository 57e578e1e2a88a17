-- Daily volume by verified flag in bytes, KiB, MiB, GiB and TiB, nine newest rows.
WITH g AS (
    SELECT CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date, verifiedDeal AS verified_deal, count(*) AS count,
           sum(CAST(pieceSize AS DOUBLE)) AS bytes
    FROM deals WHERE messageTime IS NOT NULL GROUP BY 1, 2
), last AS (
    SELECT * FROM g ORDER BY date DESC, verified_deal DESC NULLS LAST LIMIT 9
)
SELECT date, verified_deal, count, bytes, bytes / 1024 AS kib, bytes / 1048576 AS mib,
       bytes / 1073741824 AS gib, bytes / 1099511627776 AS tib
FROM last ORDER BY date ASC, verified_deal ASC NULLS FIRST
