-- Batches of 100 consecutive non-empty heights (numbered from 0 in height
-- order) and, per batch and fact table with rows there: the batch's block
-- count, height range, Y/M/D/H of its earliest block time, and the rows.
-- uses: coin_transfer_extract, fee_extract, marker_transfer_extract, marker_supply_extract, attribute_event_extract
WITH non_empty AS (
    SELECT height,
           min(CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP)) AS t
    FROM chain_blocks WHERE num_txs > 0 GROUP BY height
), numbered AS (
    SELECT height, t, (row_number() OVER (ORDER BY height) - 1) // 100 AS batch_no FROM non_empty
), info AS (
    SELECT batch_no, CAST(count(*) AS INTEGER) AS block_count, min(height) AS first_height,
           max(height) AS last_height, min(t) AS first_time
    FROM numbered GROUP BY batch_no
), fact_rows AS (
    SELECT 'coin_transfer' AS tbl, block_height FROM coin_transfer_extract
    UNION ALL SELECT 'fees', block_height FROM fee_extract
    UNION ALL SELECT 'marker_transfer', block_height FROM marker_transfer_extract
    UNION ALL SELECT 'marker_supply', block_height FROM marker_supply_extract
    UNION ALL SELECT 'attributes', block_height FROM attribute_event_extract
)
SELECT CAST(i.batch_no AS BIGINT) AS batch_no, r.tbl AS "table", i.block_count, i.first_height, i.last_height,
       concat_ws('/', year(i.first_time), month(i.first_time), day(i.first_time), hour(i.first_time)) AS key,
       count(*) AS rows
FROM fact_rows r JOIN numbered n ON n.height = r.block_height JOIN info i ON i.batch_no = n.batch_no
GROUP BY i.batch_no, r.tbl, i.block_count, i.first_height, i.last_height, i.first_time
