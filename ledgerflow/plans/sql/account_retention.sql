-- Of the accounts first active in a month (as payer of a distinct transaction,
-- or sender or recipient of a coin transfer), how many are active in each month
-- up to the latest one.
-- uses: coin_transfer_extract
WITH b AS (SELECT DISTINCT height, block_time FROM chain_blocks),
seen AS (
    SELECT t.payer AS account, date_trunc('month', CAST(replace(
               regexp_replace(b.block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP)) AS month
    FROM (SELECT DISTINCT * FROM ledger_txs) t JOIN b ON b.height = t.height
    UNION SELECT sender, date_trunc('month', block_timestamp) FROM coin_transfer_extract
    UNION SELECT recipient, date_trunc('month', block_timestamp) FROM coin_transfer_extract
), active AS (
    SELECT account, CAST(month AS DATE) AS month FROM seen WHERE account IS NOT NULL
), cohorts AS (
    SELECT account, min(month) AS cohort FROM active GROUP BY account
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active
), counts AS (
    SELECT c.cohort, a.month, count(*) AS active FROM active a JOIN cohorts c ON c.account = a.account GROUP BY ALL
)
SELECT s.cohort, m.month, CAST(date_diff('month', s.cohort, m.month) AS INT) AS months_since, s.cohort_size,
       coalesce(n.active, 0) AS active, coalesce(n.active, 0) / s.cohort_size AS share
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN counts n ON n.cohort = s.cohort AND n.month = m.month
