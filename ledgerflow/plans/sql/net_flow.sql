-- Net nhash flow per address over the whole 2021 span: received minus sent.
-- uses: coin_transfer_extract
WITH x AS (
    SELECT recipient, sender,
           CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM coin_transfer_extract
    WHERE denom = 'nhash'
      AND block_timestamp BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59.999999'
), legs AS (
    SELECT recipient AS address, amt AS delta FROM x UNION ALL SELECT sender, -amt FROM x
)
SELECT address, TIMESTAMP '2021-01-01 00:00:00' AS start, TIMESTAMP '2021-12-31 23:59:59.999999' AS "end",
       CAST(coalesce(sum(delta), 0) AS DECIMAL(38,0)) AS total, 'nhash' AS denom
FROM legs WHERE address IS NOT NULL GROUP BY address
