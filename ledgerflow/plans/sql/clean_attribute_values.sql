-- Every attribute of marker and account-attribute events of distinct
-- transactions, with its value as given and cleaned by ten decode-and-unquote
-- passes (a pass keeps its result only when it is all printable ASCII).
WITH RECURSIVE
ev AS (
    SELECT tx_hash, e, i - 1 AS event_index
    FROM (SELECT tx_hash, unnest(events) AS e, generate_subscripts(events, 1) AS i
          FROM (SELECT DISTINCT * FROM ledger_txs))
    WHERE starts_with(e.event_type, 'lex.marker.v1.EventMarker')
       OR starts_with(e.event_type, 'lex.attribute.v1.EventAttribute')
),
attrs AS (
    SELECT tx_hash, event_index, unnest(e.attributes) AS a, generate_subscripts(e.attributes, 1) - 1 AS attr_index
    FROM ev
),
vals AS (SELECT DISTINCT a.value AS raw FROM attrs WHERE a.value IS NOT NULL),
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
SELECT DISTINCT x.tx_hash, CAST(x.event_index AS INTEGER) AS event_index, CAST(x.attr_index AS INTEGER) AS attr_index,
       x.a.key AS key, x.a.value AS raw, c.clean
FROM attrs x LEFT JOIN cleaned c ON c.raw = x.a.value
