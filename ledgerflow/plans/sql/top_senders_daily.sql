-- Per UTC date, the ten senders of the most nhash, ties by sender.
-- uses: coin_transfer_extract
WITH per AS (
    SELECT CAST(block_timestamp AS DATE) AS date, sender,
           CAST(coalesce(sum(CASE WHEN amount = '' THEN CAST(0 AS DECIMAL(38,0))
                WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END), 0)
                AS DECIMAL(38,0)) AS sent,
           count(*) AS transfers
    FROM coin_transfer_extract WHERE denom = 'nhash' AND sender IS NOT NULL
    GROUP BY CAST(block_timestamp AS DATE), sender
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY sent DESC, sender ASC) AS rank FROM per
)
SELECT date, CAST(rank AS INTEGER) AS rank, sender, sent, transfers FROM ranked WHERE rank <= 10
