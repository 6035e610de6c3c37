-- nhash transfers below 1,000,000,000 that reach it together with the sender's
-- other small ones of the 24 hours before.
-- uses: coin_transfer_extract
WITH small AS (
    SELECT hash, sender, block_height, block_timestamp, CAST(amount AS DECIMAL(38,0)) AS value
    FROM coin_transfer_extract
    WHERE denom = 'nhash' AND regexp_full_match(amount, '[0-9]{1,38}') AND CAST(amount AS DECIMAL(38,0)) > 0
      AND CAST(amount AS DECIMAL(38,0)) < 1000000000 AND sender IS NOT NULL AND sender IS DISTINCT FROM recipient
), summed AS (
    SELECT hash, sender, block_height, block_timestamp, count(*) OVER w AS transfers,
           CAST(sum(value) OVER w AS DECIMAL(38,0)) AS total, min(block_timestamp) OVER w AS window_start
    FROM small
    WINDOW w AS (PARTITION BY sender ORDER BY block_timestamp
                 RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
)
SELECT * FROM summed WHERE total >= 1000000000
