-- uses: datasets/strict_cells
WITH cells AS (SELECT DISTINCT * FROM strict_cells)
SELECT
    record_id, rule_id, spec_name, field_name, cell,
    CASE
        WHEN is_blank IS NOT FALSE THEN if(is_required, 'missing', NULL)
        WHEN value_type NOT IN ('integer', 'number') THEN NULL
        WHEN value_type = 'integer' AND as_integer IS NULL THEN 'not_integer'
        WHEN as_number IS NULL THEN 'not_number'
        WHEN isnan(as_number) THEN NULL
        WHEN as_number < lower_bound THEN 'too_low'
        WHEN as_number > upper_bound THEN 'too_high'
    END AS fault
FROM (SELECT DISTINCT record_id FROM raw_movies)
JOIN field_rules ON true
LEFT JOIN cells USING (record_id, field_name)
WHERE fault IS NOT NULL
