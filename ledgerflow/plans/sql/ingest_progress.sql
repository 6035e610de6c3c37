-- The largest delivered height divisible by 100.
SELECT 'last_known' AS name, max(CASE WHEN height % 100 = 0 THEN height END) AS block_height FROM chain_blocks
