-- Content key of each distinct transaction: upper-case hex SHA-256 of its
-- tx_hash, height, code, payer and memo, nulls dropped, joined with nothing.
SELECT DISTINCT tx_hash,
       upper(sha256(concat_ws('', tx_hash, CAST(height AS VARCHAR), CAST(code AS VARCHAR), payer, memo))) AS hash
FROM ledger_txs
