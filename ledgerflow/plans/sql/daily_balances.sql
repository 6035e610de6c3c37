-- Per account and UTC date with an nhash coin transfer: the running sum of
-- received minus sent over its rows in (height, hash) order, taken after the
-- day's last row, with that row's timestamp and height.
-- uses: coin_transfer_extract
WITH amt AS (
    SELECT *, CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                   WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS a
    FROM coin_transfer_extract WHERE denom = 'nhash'
), legs AS (
    SELECT recipient AS account, a AS delta, block_height, block_timestamp, hash FROM amt WHERE recipient IS NOT NULL
    UNION ALL
    SELECT sender, -a, block_height, block_timestamp, hash FROM amt WHERE sender IS NOT NULL
), run AS (
    SELECT account, CAST(block_timestamp AS DATE) AS date, block_timestamp, block_height,
           sum(delta) OVER (PARTITION BY account ORDER BY block_height, hash) AS bal,
           row_number() OVER (PARTITION BY account, CAST(block_timestamp AS DATE)
                              ORDER BY block_height DESC, hash DESC) AS rn
    FROM legs
)
SELECT account, date, CAST(coalesce(bal, 0) AS DECIMAL(38,0)) AS balance, block_timestamp AS timestamp,
       block_height AS height
FROM run WHERE rn = 1
