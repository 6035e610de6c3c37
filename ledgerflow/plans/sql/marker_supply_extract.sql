-- marker_supply: one row per marker lifecycle event (Activate, Burn, Cancel,
-- Delete, Finalize, Mint, SetDenomMetadata, Withdraw) of a successful
-- transaction; each type fills only its own columns, values cleaned as in
-- marker_transfer, keyed by the SHA-256 of the non-null values in column order.
WITH RECURSIVE
marker_events AS (
    SELECT tx_hash, height AS block_height, e
    FROM (SELECT tx_hash, height, unnest(events) AS e FROM ledger_txs WHERE code IS NULL OR code = 0)
    WHERE e.event_type IN ('lex.marker.v1.EventMarkerActivate', 'lex.marker.v1.EventMarkerBurn', 'lex.marker.v1.EventMarkerCancel', 'lex.marker.v1.EventMarkerDelete', 'lex.marker.v1.EventMarkerFinalize', 'lex.marker.v1.EventMarkerMint', 'lex.marker.v1.EventMarkerSetDenomMetadata', 'lex.marker.v1.EventMarkerWithdraw')
),
raw_values AS (
    SELECT tx_hash, block_height, e.event_type AS event_type,
           list_filter(e.attributes, lambda a: a.key = 'coins')[-1].value AS coins_raw,
           list_filter(e.attributes, lambda a: a.key = 'denom')[-1].value AS denom_raw,
           list_filter(e.attributes, lambda a: a.key = 'amount')[-1].value AS amount_raw,
           list_filter(e.attributes, lambda a: a.key = 'administrator')[-1].value AS administrator_raw,
           list_filter(e.attributes, lambda a: a.key = 'to_address')[-1].value AS to_address_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_base')[-1].value AS metadata_base_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_description')[-1].value AS metadata_description_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_display')[-1].value AS metadata_display_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_denom_units')[-1].value AS metadata_denom_units_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_name')[-1].value AS metadata_name_raw,
           list_filter(e.attributes, lambda a: a.key = 'metadata_symbol')[-1].value AS metadata_symbol_raw
    FROM marker_events
),
vals AS (
    SELECT DISTINCT v AS raw FROM (
        SELECT coins_raw AS v FROM raw_values
        UNION ALL SELECT denom_raw AS v FROM raw_values
        UNION ALL SELECT amount_raw AS v FROM raw_values
        UNION ALL SELECT administrator_raw AS v FROM raw_values
        UNION ALL SELECT to_address_raw AS v FROM raw_values
        UNION ALL SELECT metadata_base_raw AS v FROM raw_values
        UNION ALL SELECT metadata_description_raw AS v FROM raw_values
        UNION ALL SELECT metadata_display_raw AS v FROM raw_values
        UNION ALL SELECT metadata_denom_units_raw AS v FROM raw_values
        UNION ALL SELECT metadata_name_raw AS v FROM raw_values
        UNION ALL SELECT metadata_symbol_raw AS v FROM raw_values) WHERE v IS NOT NULL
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
    SELECT r.tx_hash, r.block_height, r.event_type, CAST(NULL AS VARCHAR) AS from_address,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerWithdraw') THEN c_coins.clean END AS coins,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerActivate', 'lex.marker.v1.EventMarkerBurn', 'lex.marker.v1.EventMarkerCancel', 'lex.marker.v1.EventMarkerDelete', 'lex.marker.v1.EventMarkerFinalize', 'lex.marker.v1.EventMarkerMint', 'lex.marker.v1.EventMarkerWithdraw') THEN c_denom.clean END AS denom,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerBurn', 'lex.marker.v1.EventMarkerMint') THEN c_amount.clean END AS amount,
           c_administrator.clean AS administrator,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerWithdraw') THEN c_to_address.clean END AS to_address,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_base.clean END AS metadata_base,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_description.clean END AS metadata_description,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_display.clean END AS metadata_display,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_denom_units.clean END AS metadata_denom_units,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_name.clean END AS metadata_name,
           CASE WHEN r.event_type IN ('lex.marker.v1.EventMarkerSetDenomMetadata') THEN c_metadata_symbol.clean END AS metadata_symbol
    FROM raw_values r
    LEFT JOIN cleaned c_coins ON c_coins.raw = r.coins_raw
    LEFT JOIN cleaned c_denom ON c_denom.raw = r.denom_raw
    LEFT JOIN cleaned c_amount ON c_amount.raw = r.amount_raw
    LEFT JOIN cleaned c_administrator ON c_administrator.raw = r.administrator_raw
    LEFT JOIN cleaned c_to_address ON c_to_address.raw = r.to_address_raw
    LEFT JOIN cleaned c_metadata_base ON c_metadata_base.raw = r.metadata_base_raw
    LEFT JOIN cleaned c_metadata_description ON c_metadata_description.raw = r.metadata_description_raw
    LEFT JOIN cleaned c_metadata_display ON c_metadata_display.raw = r.metadata_display_raw
    LEFT JOIN cleaned c_metadata_denom_units ON c_metadata_denom_units.raw = r.metadata_denom_units_raw
    LEFT JOIN cleaned c_metadata_name ON c_metadata_name.raw = r.metadata_name_raw
    LEFT JOIN cleaned c_metadata_symbol ON c_metadata_symbol.raw = r.metadata_symbol_raw
),
timed AS (
    SELECT x.*, b.block_time,
           regexp_replace(regexp_replace(b.block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text
    FROM rows x JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = x.block_height
)
SELECT DISTINCT
    upper(sha256(concat_ws('', event_type, block_height::VARCHAR, iso_text, tx_hash, coins, denom, amount, administrator, to_address, from_address, metadata_base, metadata_description, metadata_display, metadata_denom_units, metadata_name, metadata_symbol))) AS hash,
    event_type, block_height,
    CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
    tx_hash, coins, denom, amount, administrator, to_address, from_address, metadata_base, metadata_description, metadata_display, metadata_denom_units, metadata_name, metadata_symbol
FROM timed
