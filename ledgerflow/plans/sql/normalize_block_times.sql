-- Per height (first delivery): the time text as given, cut to microseconds,
-- its UTC date, the text with trailing fraction zeros cut (iso_text), and the
-- fraction padded to 3, 6 or 9 digits or dropped when zero, then ':00'
-- seconds dropped when the fraction was dropped (fee_text).
WITH b AS (
    SELECT height, arg_min(block_time, (received_at, block_time)) AS block_time FROM chain_blocks GROUP BY height
), parts AS (
    SELECT height, block_time,
           CAST(replace(regexp_replace(block_time, '(\.[0-9]{6})[0-9]+', '\1'), 'Z', '') AS TIMESTAMP) AS ts,
           rtrim(regexp_extract(block_time, '\.([0-9]+)', 1), '0') AS sig,
           regexp_extract(block_time, '^([^.Z]*)', 1) AS head
    FROM b
)
SELECT height AS block_height, block_time, ts AS block_timestamp, CAST(ts AS DATE) AS block_date,
       regexp_replace(regexp_replace(block_time, '(\.[0-9]*?)0+Z$', '\1Z'), '\.Z$', 'Z') AS iso_text,
       CASE WHEN length(sig) = 0 AND ends_with(head, ':00') THEN left(head, length(head) - 3) ELSE head END
       || CASE WHEN length(sig) = 0 THEN ''
               WHEN length(sig) <= 3 THEN '.' || rpad(sig, 3, '0')
               WHEN length(sig) <= 6 THEN '.' || rpad(sig, 6, '0')
               ELSE '.' || rpad(sig, 9, '0') END || 'Z' AS fee_text
FROM parts
