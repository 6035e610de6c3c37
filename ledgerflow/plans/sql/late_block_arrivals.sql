-- Heights whose earliest arrival came after the earliest arrival of some
-- greater height: how many greater heights overtook them, and the delay from
-- block time to arrival.
WITH f AS (
    SELECT height, min(received_at) AS r,
           min(CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP)) AS t
    FROM chain_blocks GROUP BY height
)
SELECT a.height AS block_height, timezone('UTC', a.r) AS received_at, count(*) AS overtaken_by,
       (epoch_us(a.r) - epoch_us(a.t)) / 1000000.0 AS delay_seconds
FROM f a JOIN f b ON b.height > a.height AND b.r < a.r
GROUP BY a.height, a.r, a.t
