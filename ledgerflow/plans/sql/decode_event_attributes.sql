-- Every attribute of the transaction-result events and begin-block events of
-- distinct valid node dumps, with key and value base64-decoded once (text
-- that is not base64, or whose bytes are not UTF-8, stays as given) and the
-- index flag false when absent.
WITH d AS (
    SELECT DISTINCT body FROM node_dumps
), objects AS (
    SELECT CASE WHEN json_valid(body) THEN body END AS j FROM d
), typed AS (
    SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM objects WHERE j IS NOT NULL
), valid AS (
    SELECT CAST(json_extract_string(o, '$.height') AS BIGINT) AS block_height,
           CAST(json_extract(o, '$.blockResult.txsResults') AS JSON[]) AS results,
           coalesce(CAST(json_extract(o, '$.blockResult.beginBlockEvents') AS JSON[]), []::JSON[]) AS block_events
    FROM typed
    WHERE o IS NOT NULL
      AND regexp_full_match(coalesce(json_extract_string(o, '$.height'), ''), '[0-9]+')
      AND json_extract_string(o, '$.block.header.time') IS NOT NULL
      AND coalesce(json_type(o, '$.blockResult.txsResults'), 'NULL') = 'ARRAY'
), tx_results AS (
    SELECT block_height, unnest(results) AS res, generate_subscripts(results, 1) - 1 AS tx_index FROM valid
), events AS (
    SELECT block_height, 'tx' AS scope, tx_index, evs
    FROM (SELECT block_height, tx_index, coalesce(CAST(json_extract(res, '$.events') AS JSON[]), []::JSON[]) AS evs
          FROM tx_results)
    UNION ALL
    SELECT block_height, 'block', NULL, block_events FROM valid
), one_event AS (
    SELECT block_height, scope, tx_index, unnest(evs) AS e, generate_subscripts(evs, 1) - 1 AS event_index FROM events
), attrs AS (
    SELECT block_height, scope, tx_index, event_index, json_extract_string(e, '$.type') AS event_type, a, attr_index
    FROM (SELECT *, unnest(coalesce(CAST(json_extract(e, '$.attributes') AS JSON[]), []::JSON[])) AS a,
                 generate_subscripts(coalesce(CAST(json_extract(e, '$.attributes') AS JSON[]), []::JSON[]), 1) - 1 AS attr_index
          FROM one_event)
), raw AS (
    SELECT *, json_extract_string(a, '$.key') AS k, json_extract_string(a, '$.value') AS v,
           coalesce(CAST(json_extract(a, '$.index') AS BOOLEAN), FALSE) AS flag
    FROM attrs
)
SELECT DISTINCT block_height, scope, CAST(tx_index AS INTEGER) AS tx_index, CAST(event_index AS INTEGER) AS event_index,
       CAST(attr_index AS INTEGER) AS attr_index, event_type,
       CASE WHEN regexp_full_match(k, '[A-Za-z0-9+/]*=*') AND length(rtrim(k, '=')) % 4 <> 1
            THEN coalesce(try(decode(from_base64(rtrim(k, '=') || repeat('=', (4 - length(rtrim(k, '=')) % 4) % 4)))), k)
            ELSE k END AS key,
       CASE WHEN regexp_full_match(v, '[A-Za-z0-9+/]*=*') AND length(rtrim(v, '=')) % 4 <> 1
            THEN coalesce(try(decode(from_base64(rtrim(v, '=') || repeat('=', (4 - length(rtrim(v, '=')) % 4) % 4)))), v)
            ELSE v END AS value,
       flag AS index
FROM raw
