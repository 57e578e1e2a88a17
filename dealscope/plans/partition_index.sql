-- Sorted dates per client name, plus a NULL-named row with all dates.
WITH p AS (
    SELECT DISTINCT client_names.clientName AS client_name, CAST(make_timestamp(CAST(floor(epoch_us(messageTime) / 86400000000.0) AS BIGINT) * 86400000000) AS DATE) AS date
    FROM deals JOIN client_names ON deals.client = client_names.address
    WHERE messageTime IS NOT NULL
)
SELECT client_name, list_sort(list(date)) AS dates FROM p WHERE client_name IS NOT NULL GROUP BY client_name
UNION ALL
SELECT NULL, list_sort(list(DISTINCT date)) FROM p
