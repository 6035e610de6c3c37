-- Per UTC date, message type and denom of the total: elements, summed counts
-- and exact summed amounts over every element of readable message-fee values
-- (JSON arrays of objects that all carry a total) of successful distinct
-- transactions; other values are counted per date under '(unreadable)'.
WITH b AS (SELECT DISTINCT height, block_time FROM chain_blocks),
ev AS (
    SELECT height, unnest(events) AS e FROM (SELECT DISTINCT * FROM ledger_txs) WHERE code IS NULL OR code = 0
), attrs AS (
    SELECT height, unnest(e.attributes) AS a FROM ev WHERE e.event_type = 'lex.msgfees.v1.EventMsgFees'
), dated AS (
    SELECT CAST(CAST(replace(regexp_replace(b.block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS DATE) AS date,
           x.a.value AS v
    FROM attrs x JOIN b ON b.height = x.height WHERE x.a.key = 'msg_fees'
), judged AS (
    SELECT date, v,
           CASE WHEN v IS NULL OR NOT json_valid(v) THEN FALSE
                WHEN json_type(v) <> 'ARRAY' THEN FALSE
                ELSE len(list_filter(CAST(json_extract(v, '$[*]') AS JSON[]),
                         lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.total') IS NOT NULL
                                   AND json_type(x, '$.total') <> 'NULL')) = json_array_length(v) END AS readable
    FROM dated
), elems AS (
    SELECT date, unnest(CAST(json_extract(v, '$[*]') AS JSON[])) AS x FROM judged WHERE readable
), good AS (
    SELECT date, json_extract_string(x, '$.msg_type') AS msg_type, json_extract_string(x, '$.count') AS cnt,
           json_extract_string(x, '$.total') AS total, regexp_extract(json_extract_string(x, '$.total'), '^([0-9]*)', 1) AS digits
    FROM elems
)
SELECT date, msg_type, regexp_extract(total, '(?s)^[0-9]*(.*)$', 1) AS denom, count(*) AS elements,
       CAST(coalesce(sum(TRY_CAST(cnt AS BIGINT)), 0) AS BIGINT) AS count_sum,
       CAST(coalesce(sum(CASE WHEN digits = '' THEN CAST(0 AS DECIMAL(38,0))
                              WHEN regexp_full_match(digits, '[0-9]{1,38}') THEN CAST(digits AS DECIMAL(38,0)) END), 0)
            AS DECIMAL(38,0)) AS total
FROM good GROUP BY date, msg_type, regexp_extract(total, '(?s)^[0-9]*(.*)$', 1)
UNION ALL
SELECT date, '(unreadable)', NULL, count(*), 0, CAST(0 AS DECIMAL(38,0)) FROM judged WHERE NOT readable GROUP BY date
