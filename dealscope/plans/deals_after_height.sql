-- Deals published strictly above height 3740000.
SELECT dealId, messageHeight, messageTime, provider, client, pieceCid, pieceSize
FROM deals WHERE messageHeight > 3740000
