-- Distinct providers numbered in numeric order of their IDs.
WITH m AS (
    SELECT DISTINCT miner, TRY_CAST(substr(miner, 3) AS BIGINT) AS n
    FROM power_samples WHERE miner IS NOT NULL
)
SELECT row_number() OVER (ORDER BY n ASC NULLS LAST, miner) AS position, miner, n
FROM m ORDER BY position
