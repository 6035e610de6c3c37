-- Per (marker denom, address): exact amounts received and sent through marker
-- transfers, plus withdrawals (the leading digits of the coins) received;
-- amounts that are not 1 to 38 digits and null addresses are skipped.
-- uses: marker_transfer_extract, marker_supply_extract
WITH t AS (
    SELECT denom, to_address, from_address,
           CASE WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM marker_transfer_extract
), w AS (
    SELECT denom, to_address,
           CASE WHEN regexp_full_match(regexp_extract(coins, '^([0-9]*)', 1), '[0-9]{1,38}')
                THEN CAST(regexp_extract(coins, '^([0-9]*)', 1) AS DECIMAL(38,0)) END AS amt
    FROM marker_supply_extract WHERE event_type = 'lex.marker.v1.EventMarkerWithdraw'
), moves AS (
    SELECT denom, to_address AS address, amt AS received, CAST(0 AS DECIMAL(38,0)) AS sent FROM t
    UNION ALL SELECT denom, from_address, CAST(0 AS DECIMAL(38,0)), amt FROM t
    UNION ALL SELECT denom, to_address, amt, CAST(0 AS DECIMAL(38,0)) FROM w
)
SELECT denom, address, CAST(sum(received) AS DECIMAL(38,0)) AS received, CAST(sum(sent) AS DECIMAL(38,0)) AS sent,
       CAST(sum(received) - sum(sent) AS DECIMAL(38,0)) AS net
FROM moves WHERE address IS NOT NULL AND received IS NOT NULL AND sent IS NOT NULL
GROUP BY denom, address
