-- Marker supply rows from height 8,000,000 on whose denom is nhash, usd.coin
-- or bond2031 (rows without a denom never match a non-empty list), with every
-- column of their extract.
-- uses: marker_supply_extract
SELECT 'MARKER_SUPPLY' AS stream_type, *
FROM marker_supply_extract
WHERE block_height >= 8000000 AND denom IN ('nhash', 'usd.coin', 'bond2031')
