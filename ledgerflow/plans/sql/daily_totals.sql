-- Per recipient and UTC date, the nhash received; days with only other
-- denoms give 0.
-- uses: coin_transfer_extract
SELECT recipient AS address, CAST(block_timestamp AS DATE) AS date,
       CAST(coalesce(sum(CASE WHEN denom = 'nhash' THEN
            CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                 WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END END), 0)
            AS DECIMAL(38,0)) AS total,
       'nhash' AS denom
FROM coin_transfer_extract WHERE recipient IS NOT NULL
GROUP BY recipient, CAST(block_timestamp AS DATE)
