-- Unordered pairs (a < b in byte order) of different signers of the same
-- distinct transactions: how many transactions, and their height span.
WITH t AS (
    SELECT row_number() OVER () AS tx_id, height, signers FROM (SELECT DISTINCT * FROM ledger_txs)
), u AS (
    SELECT DISTINCT tx_id, height, x FROM (SELECT tx_id, height, unnest(signers) AS x FROM t) WHERE x IS NOT NULL
)
SELECT p.x AS a, q.x AS b, count(*) AS together, min(p.height) AS first_height, max(p.height) AS last_height
FROM u p JOIN u q ON p.tx_id = q.tx_id AND p.x < q.x
GROUP BY p.x, q.x
