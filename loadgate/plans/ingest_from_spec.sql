-- uses: datasets/white_space
WITH judged AS (
    SELECT 'customer' AS dataset, concat_ws('; ',
        CASE WHEN coalesce(trim(c_name, chars), '') = '' THEN 'Missing c_name' END,
        CASE WHEN c_acctbal IS NULL THEN 'Missing c_acctbal'
            WHEN c_acctbal < 0 THEN 'c_acctbal out of range' END) AS error_reason
    FROM customer, white_space
    UNION ALL
    SELECT 'events', concat_ws('; ',
        CASE WHEN coalesce(trim(event_type, chars), '') = '' THEN 'Missing event_type' END,
        CASE WHEN value IS NULL THEN 'Missing value'
            WHEN value NOT BETWEEN 0 AND 100 AND NOT isnan(value) THEN 'value out of range' END)
    FROM events, white_space
    UNION ALL
    SELECT 'lineitem', concat_ws('; ',
        CASE WHEN l_quantity IS NULL THEN 'Missing l_quantity'
            WHEN l_quantity <= 0 THEN 'l_quantity out of range' END,
        CASE WHEN l_discount IS NULL THEN 'Missing l_discount'
            WHEN l_discount NOT BETWEEN 0 AND 0.08 AND NOT isnan(l_discount)
            THEN 'l_discount out of range' END,
        CASE WHEN l_tax IS NULL THEN 'Missing l_tax'
            WHEN l_tax NOT BETWEEN 0 AND 0.07 AND NOT isnan(l_tax) THEN 'l_tax out of range' END)
    FROM lineitem
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
