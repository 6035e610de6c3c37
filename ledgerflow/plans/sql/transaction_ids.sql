-- Per raw transaction of every distinct valid node dump (a JSON object with a
-- numeric height, a block header time and blockResult.txsResults): height,
-- position from 0, upper-case hex SHA-256 of the base64-decoded bytes, and
-- whether a result sits at that position.
WITH d AS (
    SELECT DISTINCT body FROM node_dumps
), objects AS (
    SELECT CASE WHEN json_valid(body) THEN body END AS j FROM d
), typed AS (
    SELECT j, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM objects WHERE j IS NOT NULL
), valid AS (
    SELECT CAST(json_extract_string(o, '$.height') AS BIGINT) AS block_height,
           coalesce(CAST(json_extract(o, '$.block.data.txs') AS VARCHAR[]), []::VARCHAR[]) AS txs,
           json_array_length(o, '$.blockResult.txsResults') AS n
    FROM typed
    WHERE o IS NOT NULL
      AND regexp_full_match(coalesce(json_extract_string(o, '$.height'), ''), '[0-9]+')
      AND json_extract_string(o, '$.block.header.time') IS NOT NULL
      AND coalesce(json_type(o, '$.blockResult.txsResults'), 'NULL') = 'ARRAY'
)
SELECT DISTINCT block_height, CAST(i - 1 AS INTEGER) AS position,
       upper(sha256(from_base64(raw))) AS tx_hash, i - 1 < n AS has_result
FROM (SELECT block_height, n, unnest(txs) AS raw, generate_subscripts(txs, 1) AS i FROM valid)
