-- Per marker denom of the supply log: exact minted and burned amounts (Mint
-- and Burn amounts that are not 1 to 38 digits are counted as bad instead),
-- their difference, the type of the latest event by (height, hash), and the
-- number of events.
-- uses: marker_supply_extract
WITH m AS (
    SELECT *, replace(event_type, 'lex.marker.v1.EventMarker', '') AS kind,
           CASE WHEN regexp_full_match(amount, '[0-9]{1,38}') THEN CAST(amount AS DECIMAL(38,0)) END AS amt
    FROM marker_supply_extract WHERE denom IS NOT NULL
), per AS (
    SELECT denom,
           CAST(coalesce(sum(CASE WHEN kind = 'Mint' THEN amt END), 0) AS DECIMAL(38,0)) AS minted,
           CAST(coalesce(sum(CASE WHEN kind = 'Burn' THEN amt END), 0) AS DECIMAL(38,0)) AS burned,
           sum(CASE WHEN kind IN ('Mint', 'Burn') AND amt IS NULL THEN 1 ELSE 0 END) AS bad_amounts,
           arg_max(kind, (block_height, hash)) AS last_event, count(*) AS events
    FROM m GROUP BY denom
)
SELECT denom, minted, burned, CAST(minted - burned AS DECIMAL(38,0)) AS net, bad_amounts, last_event, events FROM per
