-- Per denom and UTC date: transfers, volume, distinct senders and recipients.
-- uses: coin_transfer_extract
SELECT denom, CAST(block_timestamp AS DATE) AS date, count(*) AS transfers,
       CAST(coalesce(sum(CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
            WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END), 0)
            AS DECIMAL(38,0)) AS volume,
       count(DISTINCT sender) AS senders, count(DISTINCT recipient) AS recipients
FROM coin_transfer_extract GROUP BY denom, CAST(block_timestamp AS DATE)
