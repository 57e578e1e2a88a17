-- The client name list as given.
SELECT clientName AS client_name, address FROM client_names
