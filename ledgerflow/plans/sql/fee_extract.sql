-- fees: the fee charged per transaction (failed with events, or successful
-- with a transfer event) under the fee rules, keyed by the row hash with the
-- fee table's own time text.  Unreadable needed message fees are left out.
WITH candidates AS (
    SELECT tx_hash, height AS block_height, code, gas_wanted, fee_amount, fee_denom, fee_height, payer,
           (code IS NULL OR code = 0) AS success,
           list_filter(events, lambda e: e.event_type = 'lex.msgfees.v1.EventMsgFees')[-1].attributes[-1].value AS v
    FROM ledger_txs
    WHERE ((code IS NOT NULL AND code <> 0) AND len(events) > 0)
       OR ((code IS NULL OR code = 0) AND len(list_filter(events, lambda e: e.event_type = 'transfer')) > 0)
),
parsed AS (
    SELECT *,
           CASE WHEN v IS NULL THEN NULL
                WHEN json_valid(v) AND json_type(v) = 'ARRAY'
                     AND (json_array_length(v) = 0 OR regexp_matches(json_extract_string(v, '$[0].total'), '^[0-9]'))
                THEN TRUE ELSE FALSE END AS readable
    FROM candidates
),
fees AS (
    SELECT *,
           CASE WHEN v IS NULL THEN CAST(0 AS DECIMAL(38,0))
                WHEN NOT readable THEN NULL
                WHEN json_array_length(v) = 0 THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(regexp_extract(json_extract_string(v, '$[0].total'), '^([0-9]*)', 1), '[0-9]{1,38}')
                THEN CAST(regexp_extract(json_extract_string(v, '$[0].total'), '^([0-9]*)', 1) AS DECIMAL(38,0))
           END AS msg_fee,
           CASE WHEN regexp_full_match(fee_amount, '[0-9]{1,38}') THEN CAST(fee_amount AS DECIMAL(38,0)) END AS declared,
           success AND fee_height BETWEEN 8721085 AND 10046412 AS needed
    FROM parsed
),
charged AS (
    SELECT *,
           CASE WHEN NOT success AND fee_height >= 6214910 THEN CAST(gas_wanted AS DECIMAL(38,0)) * 1905
                WHEN NOT success THEN declared
                WHEN needed AND coalesce(msg_fee, 0) = 0 THEN CAST(gas_wanted AS DECIMAL(38,0)) * 1905
                ELSE declared END AS charged
    FROM fees
),
kept AS (
    SELECT * FROM charged WHERE NOT (needed AND msg_fee IS NULL) AND charged IS NOT NULL
),
timed AS (
    SELECT k.*, b.block_time,
           rtrim(regexp_extract(b.block_time, '\.([0-9]+)', 1), '0') AS sig,
           regexp_extract(b.block_time, '^([^.Z]*)', 1) AS head
    FROM kept k JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = k.block_height
),
texts AS (
    SELECT *,
           CASE WHEN length(sig) = 0 AND ends_with(head, ':00') THEN left(head, length(head) - 3) ELSE head END
           || CASE WHEN length(sig) = 0 THEN ''
                   WHEN length(sig) <= 3 THEN '.' || rpad(sig, 3, '0')
                   WHEN length(sig) <= 6 THEN '.' || rpad(sig, 6, '0')
                   ELSE '.' || rpad(sig, 9, '0') END || 'Z' AS fee_text,
           CAST(CAST(charged AS DECIMAL(38,0)) AS VARCHAR) AS fee
    FROM timed
)
SELECT DISTINCT
    upper(sha256(concat_ws('', tx_hash, block_height::VARCHAR, fee_text, fee, fee_denom, payer))) AS hash,
    tx_hash, block_height,
    CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
    fee, fee_denom, payer AS sender
FROM texts
