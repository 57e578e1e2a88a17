-- Deals active at each UTC midnight, by expanding every deal into its days.
WITH once AS (
    SELECT DISTINCT ON (dealId) * FROM deals
    WHERE dealId IS NOT NULL AND startEpoch IS NOT NULL AND endEpoch IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2035-01-01', INTERVAL 1 DAY)) AS midnight
)
SELECT CAST(midnight AS DATE) AS date, verifiedDeal AS verified_deal, count(*) AS deals,
       count(DISTINCT provider) AS providers, CAST(sum(pieceSize) AS BIGINT) AS piece_size
FROM once JOIN days ON startEpoch <= (epoch(midnight) - 1598306400) / 30
                   AND endEpoch > (epoch(midnight) - 1598306400) / 30
GROUP BY date, verified_deal
