-- Failed transactions (code not null and not 0), one row per content hash.
WITH t AS (
    SELECT DISTINCT tx_hash, height AS block_height, code AS error_code, codespace, gas_wanted, gas_used,
           CASE WHEN coalesce(codespace, '') = '' THEN CAST(code AS VARCHAR) ELSE codespace || ':' || CAST(code AS VARCHAR) END AS info
    FROM ledger_txs WHERE code IS NOT NULL AND code <> 0
), timed AS (
    SELECT t.*, b.block_time,
           regexp_replace(regexp_replace(b.block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text
    FROM t JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = t.block_height
)
SELECT DISTINCT upper(sha256(concat_ws('', tx_hash, block_height::VARCHAR, iso_text, error_code::VARCHAR, info))) AS hash,
       tx_hash, block_height,
       CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
       error_code, codespace, gas_wanted, gas_used, info
FROM timed
