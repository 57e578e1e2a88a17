-- Rows of each bridge kind's newest version.
SELECT bridge, version, miner, region, numRegions AS num_regions
FROM region_bridges r
WHERE version = (SELECT max(version) FROM region_bridges r2 WHERE r2.bridge = r.bridge)
