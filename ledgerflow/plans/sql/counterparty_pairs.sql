-- Per (sender, recipient, denom): transfers, exact amount and height span.
-- uses: coin_transfer_extract
SELECT sender, recipient, denom, count(*) AS transfers,
       CAST(coalesce(sum(CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
            WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END), 0)
            AS DECIMAL(38,0)) AS amount,
       min(block_height) AS first_height, max(block_height) AS last_height
FROM coin_transfer_extract WHERE sender IS NOT NULL AND recipient IS NOT NULL
GROUP BY sender, recipient, denom
