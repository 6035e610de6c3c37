-- Message events of successful distinct transactions whose action (last value,
-- cleaned by ten decode-and-unquote passes) is memorialize_contract_request,
-- with the event's position from 0 and its cleaned sender.
WITH RECURSIVE
msg AS (
    SELECT tx_hash, height AS block_height, e, i - 1 AS event_index
    FROM (SELECT tx_hash, height, unnest(events) AS e, generate_subscripts(events, 1) AS i
          FROM (SELECT DISTINCT * FROM ledger_txs) WHERE code IS NULL OR code = 0)
    WHERE e.event_type = 'message'
),
raw_values AS (
    SELECT tx_hash, block_height, event_index,
           list_filter(e.attributes, lambda a: a.key = 'action')[-1].value AS action_raw,
           list_filter(e.attributes, lambda a: a.key = 'sender')[-1].value AS sender_raw
    FROM msg
),
vals AS (
    SELECT DISTINCT v AS raw FROM (
        SELECT action_raw AS v FROM raw_values UNION ALL SELECT sender_raw FROM raw_values) WHERE v IS NOT NULL
),
steps(raw, v, i) AS (
    SELECT raw, raw, 0 FROM vals
    UNION ALL
    SELECT s.raw, CASE WHEN q.t IS NOT NULL AND regexp_full_match(q.t, '[\x20-\x7E]*') THEN q.t ELSE s.v END, s.i + 1
    FROM steps s,
         LATERAL (SELECT CASE
                    WHEN regexp_full_match(s.v, '[A-Za-z0-9+/]*=*') AND length(rtrim(s.v, '=')) % 4 <> 1
                    THEN try(decode(from_base64(rtrim(s.v, '=') || repeat('=', (4 - length(rtrim(s.v, '=')) % 4) % 4))))
                    ELSE s.v END AS d) dd,
         LATERAL (SELECT CASE WHEN length(dd.d) >= 2 AND starts_with(dd.d, '"') AND ends_with(dd.d, '"')
                              THEN substr(dd.d, 2, length(dd.d) - 2) ELSE dd.d END AS t) q
    WHERE s.i < 10
),
cleaned AS (SELECT raw, v AS clean FROM steps WHERE i = 10)
SELECT DISTINCT r.tx_hash, CAST(r.event_index AS INTEGER) AS event_index, r.block_height,
       CAST(replace(regexp_replace(b.block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
       cs.clean AS sender
FROM raw_values r
JOIN cleaned ca ON ca.raw = r.action_raw
LEFT JOIN cleaned cs ON cs.raw = r.sender_raw
JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = r.block_height
WHERE ca.clean = 'memorialize_contract_request'
