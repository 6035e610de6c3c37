-- Per marker base: the metadata of its SetDenomMetadata event with the
-- greatest (height, hash), that event's height, and how many such events.
-- uses: marker_supply_extract
WITH per AS (
    SELECT metadata_base AS base,
           arg_max({'description': metadata_description, 'display': metadata_display,
                    'denom_units': metadata_denom_units, 'name': metadata_name, 'symbol': metadata_symbol,
                    'administrator': administrator, 'set_height': block_height}, (block_height, hash)) AS m,
           count(*) AS versions
    FROM marker_supply_extract
    WHERE event_type = 'lex.marker.v1.EventMarkerSetDenomMetadata' AND metadata_base IS NOT NULL
    GROUP BY metadata_base
)
SELECT base, m.description AS description, m.display AS display, m.denom_units AS denom_units, m.name AS name,
       m.symbol AS symbol, m.administrator AS administrator, m.set_height AS set_height, versions
FROM per
