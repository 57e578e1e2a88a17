-- Spans of epochs over which a piece is stored without a gap, and since when one deal alone keeps it.
WITH d AS (
    SELECT DISTINCT ON (dealId) dealId, pieceCid AS piece_cid, provider, startEpoch AS s, endEpoch AS e
    FROM deals WHERE dealId IS NOT NULL AND pieceCid IS NOT NULL AND startEpoch < endEpoch
), reached AS (
    SELECT *, max(e) OVER (PARTITION BY piece_cid ORDER BY s, dealId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
    FROM d
), placed AS (
    SELECT *, count(*) FILTER (r IS NULL OR s > r) OVER (PARTITION BY piece_cid ORDER BY s, dealId) AS span FROM reached
), moments AS (
    SELECT DISTINCT piece_cid, span, unnest([s, e]) AS epoch FROM placed
), levels AS (
    SELECT m.piece_cid, m.span, m.epoch, count(p.dealId) AS copies
    FROM moments m LEFT JOIN placed p ON p.piece_cid = m.piece_cid AND p.span = m.span AND p.s <= m.epoch AND m.epoch < p.e
    GROUP BY ALL
), most AS (
    SELECT piece_cid, span, max(copies) AS max_copies, max(epoch) FILTER (copies > 1) AS several FROM levels GROUP BY ALL
), alone AS (
    SELECT l.piece_cid, l.span, min(l.epoch) AS last_copy_epoch
    FROM levels l JOIN most USING (piece_cid, span) WHERE copies = 1 AND epoch > coalesce(several, -1) GROUP BY ALL
)
SELECT p.piece_cid, min(s) AS start_epoch, max(e) AS end_epoch, count(*) AS deals, count(DISTINCT provider) AS providers,
       any_value(max_copies) AS max_copies, any_value(last_copy_epoch) AS last_copy_epoch
FROM placed p JOIN most USING (piece_cid, span) LEFT JOIN alone USING (piece_cid, span)
GROUP BY p.piece_cid, p.span
