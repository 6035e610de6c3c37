-- coin_transfer: one row per coin of each transfer event of a successful
-- transaction, values cleaned by ten decode-and-unquote passes, keyed by
-- the SHA-256 of the row's non-null values in column order.
WITH RECURSIVE
ok_tx AS (
    SELECT tx_hash, height, events FROM ledger_txs WHERE code IS NULL OR code = 0
),
transfer_events AS (
    SELECT tx_hash, height AS block_height, ev
    FROM (SELECT tx_hash, height, unnest(events) AS ev FROM ok_tx)
    WHERE ev.event_type = 'transfer'
),
raw_values AS (
    SELECT tx_hash, block_height,
           list_filter(ev.attributes, lambda a: a.key = 'recipient')[-1].value AS recipient_raw,
           list_filter(ev.attributes, lambda a: a.key = 'sender')[-1].value AS sender_raw,
           list_filter(ev.attributes, lambda a: a.key = 'amount')[-1].value AS amount_raw
    FROM transfer_events
    WHERE len(list_filter(ev.attributes, lambda a: a.key = 'amount')) > 0
),
vals AS (
    SELECT DISTINCT v AS raw FROM (
        SELECT recipient_raw AS v FROM raw_values UNION ALL
        SELECT sender_raw FROM raw_values UNION ALL
        SELECT amount_raw FROM raw_values) WHERE v IS NOT NULL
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
cleaned AS (SELECT raw, v AS clean FROM steps WHERE i = 10),
rows AS (
    SELECT r.tx_hash, r.block_height, cr.clean AS recipient, cs.clean AS sender, ca.clean AS amount_clean
    FROM raw_values r
    LEFT JOIN cleaned cr ON cr.raw = r.recipient_raw
    LEFT JOIN cleaned cs ON cs.raw = r.sender_raw
    LEFT JOIN cleaned ca ON ca.raw = r.amount_raw
),
coins AS (
    SELECT tx_hash, block_height, recipient, sender, unnest(string_split(amount_clean, ',')) AS coin
    FROM rows WHERE amount_clean IS NOT NULL
),
timed AS (
    SELECT c.*, b.block_time,
           regexp_replace(regexp_replace(b.block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text
    FROM coins c JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = c.block_height
)
SELECT DISTINCT
    upper(sha256(concat_ws('', 'transfer', block_height::VARCHAR, iso_text, tx_hash, recipient, sender,
                           regexp_extract(coin, '^([0-9]*)', 1), regexp_extract(coin, '(?s)^[0-9]*(.*)$', 1)))) AS hash,
    'transfer' AS event_type,
    block_height,
    CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
    tx_hash, recipient, sender,
    regexp_extract(coin, '^([0-9]*)', 1) AS amount,
    regexp_extract(coin, '(?s)^[0-9]*(.*)$', 1) AS denom
FROM timed
