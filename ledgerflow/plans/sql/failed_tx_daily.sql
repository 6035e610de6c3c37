-- Per UTC date, codespace and error code of failed transactions: count, exact
-- gas used, and the share of all distinct transactions of that date.
-- uses: tx_error_extract
WITH b AS (SELECT DISTINCT height, block_time FROM chain_blocks),
per_day AS (
    SELECT CAST(CAST(replace(regexp_replace(b.block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS DATE) AS date,
           count(*) AS all_txs
    FROM (SELECT DISTINCT * FROM ledger_txs) t JOIN b ON b.height = t.height GROUP BY 1
), errs AS (
    SELECT CAST(block_timestamp AS DATE) AS date, codespace, error_code, count(*) AS failures,
           CAST(coalesce(sum(CAST(gas_used AS DECIMAL(38,0))), 0) AS DECIMAL(38,0)) AS gas_used
    FROM tx_error_extract GROUP BY CAST(block_timestamp AS DATE), codespace, error_code
)
SELECT errs.date, codespace, error_code, failures, gas_used, failures / all_txs AS share
FROM errs LEFT JOIN per_day ON per_day.date = errs.date
