-- Per UTC date on which accounts first appear (as payer or signer of a
-- distinct transaction, or sender or recipient of a coin transfer): how many,
-- and the running total.
-- uses: coin_transfer_extract
WITH b AS (SELECT DISTINCT height, block_time FROM chain_blocks),
tx AS (
    SELECT t.payer, t.signers,
           CAST(replace(regexp_replace(b.block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS ts
    FROM (SELECT DISTINCT * FROM ledger_txs) t JOIN b ON b.height = t.height
), seen AS (
    SELECT payer AS address, ts FROM tx
    UNION ALL SELECT unnest(signers) AS address, ts FROM tx
    UNION ALL SELECT sender, block_timestamp FROM coin_transfer_extract
    UNION ALL SELECT recipient, block_timestamp FROM coin_transfer_extract
), firsts AS (
    SELECT address, min(ts) AS first_seen FROM seen WHERE address IS NOT NULL GROUP BY address
), daily AS (
    SELECT CAST(first_seen AS DATE) AS date, count(*) AS new_accounts FROM firsts GROUP BY 1
)
SELECT date, new_accounts, CAST(sum(new_accounts) OVER (ORDER BY date) AS BIGINT) AS cumulative FROM daily
