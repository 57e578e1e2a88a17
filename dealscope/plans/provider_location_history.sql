-- Spans of address scans over which a provider's IPs were in the same countries.
WITH seen AS (
    SELECT DISTINCT miner, epoch AS scan, ip FROM multiaddr_ips
), g AS (
    SELECT * FROM geolite2_lookups WHERE country IS NOT NULL
), places AS (
    SELECT s.scan, s.ip,
           coalesce(arg_max(country, (g.epoch, g."timestamp")) FILTER (g.epoch <= s.scan),
                    arg_min(country, (g.epoch, g."timestamp"))) AS country
    FROM (SELECT DISTINCT scan, ip FROM seen) s JOIN g USING (ip) GROUP BY s.scan, s.ip
), scans AS (
    SELECT miner, scan, list_sort(list(DISTINCT country)) AS countries
    FROM seen JOIN places USING (scan, ip) GROUP BY miner, scan
), moves AS (
    SELECT *, lag(countries) OVER w IS DISTINCT FROM countries AS moved FROM scans WINDOW w AS (PARTITION BY miner ORDER BY scan)
), spans AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY miner ORDER BY scan) AS span FROM moves
)
SELECT miner, min(scan) AS from_epoch, max(scan) AS to_epoch, count(*) AS scans, any_value(countries) AS countries
FROM spans GROUP BY miner, span
