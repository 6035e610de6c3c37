-- Per (address, denom): received, sent and balance over all transfers.
-- uses: coin_transfer_extract
WITH x AS (
    SELECT recipient, sender, denom,
           CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM coin_transfer_extract
), legs AS (
    SELECT recipient AS address, denom, amt AS received, CAST(0 AS DECIMAL(38,0)) AS sent FROM x
    UNION ALL
    SELECT sender, denom, CAST(0 AS DECIMAL(38,0)), amt FROM x
)
SELECT address, denom, CAST(coalesce(sum(received), 0) AS DECIMAL(38,0)) AS received,
       CAST(coalesce(sum(sent), 0) AS DECIMAL(38,0)) AS sent,
       CAST(coalesce(sum(received), 0) - coalesce(sum(sent), 0) AS DECIMAL(38,0)) AS balance
FROM legs WHERE address IS NOT NULL GROUP BY address, denom
