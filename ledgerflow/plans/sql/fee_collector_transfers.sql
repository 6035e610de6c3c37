-- Every coin transfer, flagged when the fee collector receives it.
-- uses: coin_transfer_extract
SELECT hash, tx_hash, block_height, recipient, sender, amount, denom,
       coalesce(recipient = 'lx1tkyxg06460lngl2zwpcfz896hsfdjyn6nsvdm8', FALSE) AS to_collector
FROM coin_transfer_extract
