-- Pieces, providers, names and locations of every client.
WITH once AS (
    SELECT DISTINCT ON (dealId) * FROM deals WHERE dealId IS NOT NULL AND client IS NOT NULL
), piece AS (
    SELECT client, pieceCid, max(pieceSize) AS largest FROM once
    WHERE pieceCid IS NOT NULL GROUP BY ALL
), pieces AS (
    SELECT client, count(*) AS pieces, sum(largest) AS size,
           count(*) FILTER (pieceCid IN (SELECT pieceCid FROM piece GROUP BY 1 HAVING count(*) > 1)) AS shared
    FROM piece GROUP BY client
), provider AS (
    SELECT client, provider, coalesce(sum(pieceSize), 0) AS size FROM once
    WHERE provider IS NOT NULL GROUP BY ALL
), place AS (
    SELECT client, count(DISTINCT region) AS locations FROM provider JOIN region_bridges ON miner = provider
    WHERE bridge = 'csp' AND version = (SELECT max(version) FROM region_bridges WHERE bridge = 'csp')
    GROUP BY client
), total AS (
    SELECT client, count(*) AS deals, coalesce(sum(pieceSize), 0) AS piece_size,
           count(DISTINCT provider) AS providers FROM once GROUP BY client
), named AS (
    SELECT address AS client, list_sort(list(DISTINCT clientName)) AS names FROM client_names
    WHERE clientName IS NOT NULL GROUP BY address
)
SELECT client, coalesce(names, []) AS names, deals, CAST(piece_size AS BIGINT) AS piece_size,
       coalesce(pieces, 0) AS pieces, CAST(coalesce(pieces.size, 0) AS BIGINT) AS unique_piece_size,
       coalesce(shared, 0) AS shared_pieces, providers,
       (SELECT CAST(max(p.size) AS DOUBLE) FROM provider p WHERE p.client = total.client)
         / nullif(CAST(piece_size AS DOUBLE), 0) AS top_provider_share,
       coalesce(locations, 0) AS locations
FROM total LEFT JOIN pieces USING (client) LEFT JOIN place USING (client) LEFT JOIN named USING (client)
