-- Recorded DNS answers of each miner's newest metadata, parsed into address and family.
WITH li AS (
    SELECT miner, arg_max({'dns': dnsLookups}, ("timestamp", epoch)) AS x
    FROM provider_info GROUP BY miner
), h AS (
    SELECT miner, unnest(map_keys(x.dns)) AS host, unnest(map_values(x.dns)) AS answers FROM li
), a AS (
    SELECT miner, host, unnest(answers) AS answer, unnest(range(len(answers))) AS position FROM h
)
SELECT miner, host, CAST(position AS INTEGER) AS position,
       CASE WHEN json_valid(answer) THEN json_extract_string(answer, '$.address') END AS address,
       CASE WHEN json_valid(answer) THEN TRY_CAST(json_extract(answer, '$.family') AS INTEGER) END AS family
FROM a
