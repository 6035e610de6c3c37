-- Rows 20 to 69 (from 0), in (block_timestamp, hash) order, of the nhash coin
-- transfers that the exchange account lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj
-- sent or received during 2021, with direction and counterparty.
-- uses: coin_transfer_extract
SELECT hash, block_timestamp, tx_hash,
       CASE WHEN recipient = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj'
                 AND sender = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj' THEN 'self'
            WHEN recipient = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj' THEN 'in' ELSE 'out' END AS direction,
       CASE WHEN recipient = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj'
                 AND sender = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj' THEN recipient
            WHEN recipient = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj' THEN sender ELSE recipient END AS counterparty,
       amount
FROM coin_transfer_extract
WHERE (sender = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj' OR recipient = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj')
  AND denom = 'nhash'
  AND block_timestamp BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59.999999'
ORDER BY block_timestamp, hash
LIMIT 50 OFFSET 20
