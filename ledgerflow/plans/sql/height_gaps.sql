-- Runs of absent heights between delivered blocks.
WITH h AS (SELECT DISTINCT height FROM chain_blocks),
n AS (SELECT height, lead(height) OVER (ORDER BY height) AS nxt FROM h)
SELECT height + 1 AS gap_start, nxt - 1 AS gap_end, nxt - height - 1 AS missing FROM n WHERE nxt - height > 1
