-- Per UTC date of the later block: seconds between heights one apart.
WITH b AS (
    SELECT height, arg_min(block_time, (received_at, block_time)) AS block_time FROM chain_blocks GROUP BY height
), ts AS (
    SELECT height, CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS t FROM b
), j AS (
    SELECT a.t, (epoch_us(a.t) - epoch_us(p.t)) / 1000000.0 AS secs FROM ts a JOIN ts p ON p.height = a.height - 1
)
SELECT CAST(t AS DATE) AS date, count(*) AS intervals, avg(secs) AS mean_seconds, max(secs) AS max_seconds,
       min(secs) AS min_seconds
FROM j GROUP BY CAST(t AS DATE)
