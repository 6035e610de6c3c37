-- Per address seen as payer of a distinct transaction or as sender or
-- recipient of a coin transfer: transactions paid and failed, transfers in
-- and out, exact nhash fees paid, and the height span of those rows.
-- uses: coin_transfer_extract, fee_extract
WITH paid AS (
    SELECT payer AS address, count(*) AS txs_paid,
           sum(CASE WHEN code IS NOT NULL AND code <> 0 THEN 1 ELSE 0 END) AS failed_paid,
           0 AS transfers_in, 0 AS transfers_out, CAST(NULL AS DECIMAL(38,0)) AS fees, height AS h
    FROM (SELECT DISTINCT * FROM ledger_txs) WHERE payer IS NOT NULL GROUP BY payer, height
), legs AS (
    SELECT recipient AS address, 0 AS txs_paid, 0 AS failed_paid, 1 AS transfers_in, 0 AS transfers_out,
           CAST(NULL AS DECIMAL(38,0)) AS fees, block_height AS h
    FROM coin_transfer_extract WHERE recipient IS NOT NULL
    UNION ALL
    SELECT sender, 0, 0, 0, 1, NULL, block_height FROM coin_transfer_extract WHERE sender IS NOT NULL
), fee_rows AS (
    SELECT sender AS address, 0 AS txs_paid, 0 AS failed_paid, 0 AS transfers_in, 0 AS transfers_out,
           CASE WHEN fee = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(fee, '[0-9]{1,38}') THEN CAST(fee AS DECIMAL(38,0)) END AS fees,
           block_height AS h
    FROM fee_extract WHERE fee_denom = 'nhash' AND sender IS NOT NULL
), all_rows AS (
    SELECT * FROM paid UNION ALL SELECT * FROM legs UNION ALL SELECT * FROM fee_rows
)
SELECT address, CAST(sum(txs_paid) AS BIGINT) AS txs_paid, CAST(sum(failed_paid) AS BIGINT) AS failed_paid,
       CAST(sum(transfers_in) AS BIGINT) AS transfers_in, CAST(sum(transfers_out) AS BIGINT) AS transfers_out,
       CAST(coalesce(sum(fees), 0) AS DECIMAL(38,0)) AS nhash_fees, min(h) AS first_height, max(h) AS last_height
FROM all_rows GROUP BY address
