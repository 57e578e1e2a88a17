-- One row per (UTC day, dealId) from the copy with the newest messageTime.
WITH r AS (
SELECT CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date, dealId AS deal_id,
       arg_max({'a': pieceCid, 'b': pieceSize, 'c': provider, 'd': label, 'e': startEpoch,
                'f': startTime, 'g': endEpoch, 'h': endTime}, messageTime) AS x
FROM deals WHERE messageTime IS NOT NULL AND dealId IS NOT NULL
GROUP BY 1, 2
)
SELECT date, deal_id, x.a AS piece_cid, x.b AS piece_size, x.c AS provider, x.d AS label,
       x.e AS start_epoch, x.f AS start_time, x.g AS end_epoch, x.h AS end_time
FROM r
