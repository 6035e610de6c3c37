-- marker_transfer: one row per marker Transfer event of a successful
-- transaction, every value cleaned by ten decode-and-unquote passes, keyed by
-- the SHA-256 of the row's non-null values in column order.
WITH RECURSIVE
marker_events AS (
    SELECT tx_hash, height AS block_height, e
    FROM (SELECT tx_hash, height, unnest(events) AS e FROM ledger_txs WHERE code IS NULL OR code = 0)
    WHERE e.event_type IN ('lex.marker.v1.EventMarkerTransfer')
),
raw_values AS (
    SELECT tx_hash, block_height, e.event_type AS event_type,
           list_filter(e.attributes, lambda a: a.key = 'amount')[-1].value AS amount_raw,
           list_filter(e.attributes, lambda a: a.key = 'denom')[-1].value AS denom_raw,
           list_filter(e.attributes, lambda a: a.key = 'administrator')[-1].value AS administrator_raw,
           list_filter(e.attributes, lambda a: a.key = 'to_address')[-1].value AS to_address_raw,
           list_filter(e.attributes, lambda a: a.key = 'from_address')[-1].value AS from_address_raw
    FROM marker_events
),
vals AS (
    SELECT DISTINCT v AS raw FROM (
        SELECT amount_raw AS v FROM raw_values
        UNION ALL SELECT denom_raw AS v FROM raw_values
        UNION ALL SELECT administrator_raw AS v FROM raw_values
        UNION ALL SELECT to_address_raw AS v FROM raw_values
        UNION ALL SELECT from_address_raw AS v FROM raw_values) WHERE v IS NOT NULL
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
    SELECT r.tx_hash, r.block_height, r.event_type,
           c_amount.clean AS amount,
           c_denom.clean AS denom,
           c_administrator.clean AS administrator,
           c_to_address.clean AS to_address,
           c_from_address.clean AS from_address
    FROM raw_values r
    LEFT JOIN cleaned c_amount ON c_amount.raw = r.amount_raw
    LEFT JOIN cleaned c_denom ON c_denom.raw = r.denom_raw
    LEFT JOIN cleaned c_administrator ON c_administrator.raw = r.administrator_raw
    LEFT JOIN cleaned c_to_address ON c_to_address.raw = r.to_address_raw
    LEFT JOIN cleaned c_from_address ON c_from_address.raw = r.from_address_raw
),
timed AS (
    SELECT x.*, b.block_time,
           regexp_replace(regexp_replace(b.block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text
    FROM rows x JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = x.block_height
)
SELECT DISTINCT
    upper(sha256(concat_ws('', event_type, block_height::VARCHAR, iso_text, tx_hash, amount, denom, administrator,
                           to_address, from_address))) AS hash,
    event_type, block_height,
    CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
    tx_hash, amount, denom, administrator, to_address, from_address
FROM timed
