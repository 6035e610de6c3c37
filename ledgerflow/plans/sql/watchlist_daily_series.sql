-- Every watched address on every day from 2021-03-01 to 2021-03-31: net nhash
-- flow and nhash fees paid that day, 0 without activity.
-- uses: coin_transfer_extract, fee_extract
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2021-03-01', TIMESTAMP '2021-04-01', INTERVAL 1 DAY) t(d)
), x AS (
    SELECT CAST(block_timestamp AS DATE) AS day, recipient, sender,
           CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM coin_transfer_extract WHERE denom = 'nhash'
), flows AS (
    SELECT address, day, sum(delta) AS net FROM (
        SELECT recipient AS address, day, amt AS delta FROM x UNION ALL SELECT sender, day, -amt FROM x)
    GROUP BY address, day
), paid AS (
    SELECT sender AS address, CAST(block_timestamp AS DATE) AS day, sum(CAST(fee AS DECIMAL(38,0))) AS fees
    FROM fee_extract WHERE fee_denom = 'nhash' GROUP BY sender, CAST(block_timestamp AS DATE)
)
SELECT w.address, d.day, w.label, CAST(coalesce(f.net, 0) AS DECIMAL(38,0)) AS net_flow,
       CAST(coalesce(p.fees, 0) AS DECIMAL(38,0)) AS total_fees
FROM watch_accounts w CROSS JOIN days d
LEFT JOIN flows f ON f.address = w.address AND f.day = d.day
LEFT JOIN paid p ON p.address = w.address AND p.day = d.day
