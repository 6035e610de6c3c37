-- attributes: account attribute Add, Update, Delete and DistinctDelete events of
-- successful transactions, values cleaned as in marker_transfer; Update takes
-- the updated value and type, else the original ones; DistinctDelete reads its
-- type from attribute_type.  Events whose type is not null and not one of the
-- nine valid attribute types are left out.  Keyed by the SHA-256 of the row's
-- non-null values in column order (no transaction hash).
WITH RECURSIVE
attr_events AS (
    SELECT tx_hash, height AS block_height, e
    FROM (SELECT tx_hash, height, unnest(events) AS e FROM ledger_txs WHERE code IS NULL OR code = 0)
    WHERE e.event_type IN ('lex.attribute.v1.EventAttributeAdd', 'lex.attribute.v1.EventAttributeUpdate', 'lex.attribute.v1.EventAttributeDelete', 'lex.attribute.v1.EventAttributeDistinctDelete')
),
raw_values AS (
    SELECT tx_hash, block_height, e.event_type AS event_type,
           list_filter(e.attributes, lambda a: a.key = 'name')[-1].value AS name_raw,
           list_filter(e.attributes, lambda a: a.key = 'value')[-1].value AS value_raw,
           list_filter(e.attributes, lambda a: a.key = 'update_value')[-1].value AS update_value_raw,
           list_filter(e.attributes, lambda a: a.key = 'original_value')[-1].value AS original_value_raw,
           list_filter(e.attributes, lambda a: a.key = 'type')[-1].value AS type_raw,
           list_filter(e.attributes, lambda a: a.key = 'update_type')[-1].value AS update_type_raw,
           list_filter(e.attributes, lambda a: a.key = 'original_type')[-1].value AS original_type_raw,
           list_filter(e.attributes, lambda a: a.key = 'attribute_type')[-1].value AS attribute_type_raw,
           list_filter(e.attributes, lambda a: a.key = 'account')[-1].value AS account_raw,
           list_filter(e.attributes, lambda a: a.key = 'owner')[-1].value AS owner_raw
    FROM attr_events
),
vals AS (
    SELECT DISTINCT v AS raw FROM (
        SELECT name_raw AS v FROM raw_values
        UNION ALL SELECT value_raw AS v FROM raw_values
        UNION ALL SELECT update_value_raw AS v FROM raw_values
        UNION ALL SELECT original_value_raw AS v FROM raw_values
        UNION ALL SELECT type_raw AS v FROM raw_values
        UNION ALL SELECT update_type_raw AS v FROM raw_values
        UNION ALL SELECT original_type_raw AS v FROM raw_values
        UNION ALL SELECT attribute_type_raw AS v FROM raw_values
        UNION ALL SELECT account_raw AS v FROM raw_values
        UNION ALL SELECT owner_raw AS v FROM raw_values) WHERE v IS NOT NULL
),
steps(raw, v, i) AS (
    SELECT raw, raw, 0 FROM vals
    UNION ALL
    SELECT s.raw, CASE WHEN q.t IS NOT NULL AND regexp_full_match(q.t, '[\x20-\x7E]*') THEN q.t ELSE s.v END, s.i + 1
    FROM steps s,
         LATERAL (SELECT CASE
                    WHEN regexp_full_match(s.v, '[A-Za-z0-9+/]*=*') AND length(rtrim(s.v, '=')) % 4 <> 1
                    THEN try(decode(from_base64(rtrim(s.v, '=') || repeat('=', (4 - length(rtrim(s.v, '=')) % 4) % 4))))
                    ELSE s.v END AS d) dd,
         LATERAL (SELECT CASE WHEN length(dd.d) >= 2 AND starts_with(dd.d, '"') AND ends_with(dd.d, '"')
                              THEN substr(dd.d, 2, length(dd.d) - 2) ELSE dd.d END AS t) q
    WHERE s.i < 10
),
cleaned AS (SELECT raw, v AS clean FROM steps WHERE i = 10),
rows AS (
    SELECT r.block_height, r.event_type, c_name.clean AS name,
           CASE WHEN r.event_type IN ('lex.attribute.v1.EventAttributeAdd', 'lex.attribute.v1.EventAttributeDistinctDelete') THEN c_value.clean
                WHEN r.event_type = 'lex.attribute.v1.EventAttributeUpdate' THEN coalesce(c_update_value.clean, c_original_value.clean) END AS value,
           CASE WHEN r.event_type = 'lex.attribute.v1.EventAttributeAdd' THEN c_type.clean
                WHEN r.event_type = 'lex.attribute.v1.EventAttributeUpdate' THEN coalesce(c_update_type.clean, c_original_type.clean)
                WHEN r.event_type = 'lex.attribute.v1.EventAttributeDistinctDelete' THEN c_attribute_type.clean END AS type,
           c_account.clean AS account, c_owner.clean AS owner
    FROM raw_values r
    LEFT JOIN cleaned c_name ON c_name.raw = r.name_raw
    LEFT JOIN cleaned c_value ON c_value.raw = r.value_raw
    LEFT JOIN cleaned c_update_value ON c_update_value.raw = r.update_value_raw
    LEFT JOIN cleaned c_original_value ON c_original_value.raw = r.original_value_raw
    LEFT JOIN cleaned c_type ON c_type.raw = r.type_raw
    LEFT JOIN cleaned c_update_type ON c_update_type.raw = r.update_type_raw
    LEFT JOIN cleaned c_original_type ON c_original_type.raw = r.original_type_raw
    LEFT JOIN cleaned c_attribute_type ON c_attribute_type.raw = r.attribute_type_raw
    LEFT JOIN cleaned c_account ON c_account.raw = r.account_raw
    LEFT JOIN cleaned c_owner ON c_owner.raw = r.owner_raw
),
valid AS (
    SELECT * FROM rows
    WHERE type IS NULL OR type IN ('ATTRIBUTE_TYPE_UNSPECIFIED', 'ATTRIBUTE_TYPE_UUID', 'ATTRIBUTE_TYPE_JSON',
                                   'ATTRIBUTE_TYPE_STRING', 'ATTRIBUTE_TYPE_URI', 'ATTRIBUTE_TYPE_INT',
                                   'ATTRIBUTE_TYPE_FLOAT', 'ATTRIBUTE_TYPE_PROTO', 'ATTRIBUTE_TYPE_BYTES')
),
timed AS (
    SELECT x.*, b.block_time,
           regexp_replace(regexp_replace(b.block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text
    FROM valid x JOIN (SELECT DISTINCT height, block_time FROM chain_blocks) b ON b.height = x.block_height
)
SELECT DISTINCT
    upper(sha256(concat_ws('', event_type, block_height::VARCHAR, iso_text, name, value, type, account, owner))) AS hash,
    event_type, block_height,
    CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS block_timestamp,
    name, value, type, account, owner
FROM timed
