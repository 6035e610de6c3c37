-- All coin transfers with every column of their extract.
-- uses: coin_transfer_extract
SELECT 'COIN_TRANSFER' AS stream_type, * FROM coin_transfer_extract
