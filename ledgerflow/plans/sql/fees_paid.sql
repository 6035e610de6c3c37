-- Fee rows paid by the exchange account during 2021.
-- uses: fee_extract
SELECT * FROM fee_extract
WHERE sender = 'lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj'
  AND block_timestamp BETWEEN TIMESTAMP '2021-01-01 00:00:00' AND TIMESTAMP '2021-12-31 23:59:59.999999'
