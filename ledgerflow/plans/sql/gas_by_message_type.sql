-- Per primary message type (the @type of a distinct transaction's first
-- message, '(none)' without one): transactions, failures, exact gas sums and
-- the mean ratio of gas used to gas wanted where gas wanted is not 0.
WITH t AS (
    SELECT *, messages[1] AS first_msg FROM (SELECT DISTINCT * FROM ledger_txs)
), typed AS (
    SELECT *, coalesce(CASE WHEN starts_with(trim(first_msg), '{')
                            THEN try(json_extract_string(first_msg, '$."@type"')) END, '(none)') AS msg_type
    FROM t
)
SELECT msg_type, count(*) AS txs, sum(CASE WHEN code IS NOT NULL AND code <> 0 THEN 1 ELSE 0 END) AS failed,
       CAST(sum(CAST(gas_wanted AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS gas_wanted,
       CAST(sum(CAST(gas_used AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS gas_used,
       avg(CASE WHEN gas_wanted <> 0 THEN gas_used / gas_wanted END) AS mean_used_ratio
FROM typed GROUP BY msg_type
