-- For 2021-03-01: net nhash flow and nhash fees of every watched address.
-- uses: coin_transfer_extract, fee_extract
WITH x AS (
    SELECT recipient, sender,
           CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM coin_transfer_extract
    WHERE denom = 'nhash' AND CAST(block_timestamp AS DATE) = DATE '2021-03-01'
), flows AS (
    SELECT address, sum(delta) AS net FROM (
        SELECT recipient AS address, amt AS delta FROM x UNION ALL SELECT sender, -amt FROM x)
    GROUP BY address
), paid AS (
    SELECT sender AS address, sum(CAST(fee AS DECIMAL(38,0))) AS fees FROM fee_extract
    WHERE fee_denom = 'nhash' AND CAST(block_timestamp AS DATE) = DATE '2021-03-01' GROUP BY sender
)
SELECT w.address, w.label, DATE '2021-03-01' AS day,
       CAST(coalesce(f.net, 0) AS DECIMAL(38,0)) AS net_flow,
       CAST(coalesce(p.fees, 0) AS DECIMAL(38,0)) AS total_fees, 'nhash' AS denom
FROM watch_accounts w LEFT JOIN flows f ON f.address = w.address LEFT JOIN paid p ON p.address = w.address
