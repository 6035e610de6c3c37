-- Fees paid in nhash per payer over the whole 2021 span.
-- uses: fee_extract
SELECT sender AS address, TIMESTAMP '2021-01-01 00:00:00' AS start, TIMESTAMP '2021-12-31 23:59:59.999999' AS "end",
       CAST(coalesce(sum(CASE WHEN regexp_full_match(fee, '[0-9]{1,38}') THEN CAST(fee AS DECIMAL(38,0)) END), 0)
            AS DECIMAL(38,0)) AS total,
       'nhash' AS denom
FROM fee_extract
WHERE fee_denom = 'nhash'
  AND block_timestamp BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59.999999'
GROUP BY sender
