-- Per UTC hour of block time (first delivery of each height): blocks, empty
-- blocks, and the distinct transactions at those heights with their events
-- and failures.
WITH b AS (
    SELECT height, arg_min(block_time, (received_at, block_time)) AS block_time,
           arg_min(num_txs, (received_at, block_time)) AS num_txs
    FROM chain_blocks GROUP BY height
), bh AS (
    SELECT height, num_txs,
           date_trunc('hour', CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP)) AS hour
    FROM b
), per_block AS (
    SELECT hour, count(*) AS blocks, sum(CASE WHEN num_txs = 0 THEN 1 ELSE 0 END) AS empty_blocks FROM bh GROUP BY hour
), per_tx AS (
    SELECT bh.hour, count(*) AS txs, sum(len(t.events)) AS events,
           sum(CASE WHEN t.code IS NOT NULL AND t.code <> 0 THEN 1 ELSE 0 END) AS failed
    FROM (SELECT DISTINCT * FROM ledger_txs) t JOIN bh ON bh.height = t.height GROUP BY bh.hour
)
SELECT per_block.hour, blocks, empty_blocks, coalesce(txs, 0) AS txs, coalesce(events, 0) AS events,
       coalesce(failed, 0) AS failed
FROM per_block LEFT JOIN per_tx ON per_tx.hour = per_block.hour
