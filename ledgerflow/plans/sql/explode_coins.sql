-- For the amount (last value) of every transfer event of distinct
-- transactions: one row per comma-separated item, numbered from 0, split into
-- its leading digits (amount) and the rest (denom).
WITH ev AS (
    SELECT tx_hash, e, i - 1 AS event_index
    FROM (SELECT tx_hash, unnest(events) AS e, generate_subscripts(events, 1) AS i
          FROM (SELECT DISTINCT * FROM ledger_txs))
    WHERE e.event_type = 'transfer'
), amounts AS (
    SELECT tx_hash, event_index, list_filter(e.attributes, lambda a: a.key = 'amount')[-1].value AS amount FROM ev
), items AS (
    SELECT tx_hash, event_index, unnest(string_split(amount, ',')) AS coin,
           generate_subscripts(string_split(amount, ','), 1) - 1 AS item
    FROM amounts WHERE amount IS NOT NULL
)
SELECT DISTINCT tx_hash, CAST(event_index AS INTEGER) AS event_index, CAST(item AS INTEGER) AS item, coin,
       regexp_extract(coin, '^([0-9]*)', 1) AS amount, regexp_extract(coin, '(?s)^[0-9]*(.*)$', 1) AS denom
FROM items
