-- uses: datasets/strict_cells
WITH types AS (
    SELECT
        field_name,
        CASE
            WHEN bool_and(is_blank) THEN 'text'
            WHEN 10 * count(as_integer) >= 9 * count(*) FILTER (NOT is_blank) THEN 'integer'
            WHEN 10 * count(as_number) >= 9 * count(*) FILTER (NOT is_blank) THEN 'number'
            ELSE 'text'
        END AS value_type,
        50 * count(*) FILTER (is_blank) <= count(*) AS is_required
    FROM strict_cells
    GROUP BY field_name
), sorted AS (
    SELECT field_name, list(as_number ORDER BY as_number) AS numbers, (count(*) + 99) // 100 AS k
    FROM strict_cells JOIN types USING (field_name)
    WHERE isfinite(as_number)
        AND (value_type = 'number' OR (value_type = 'integer' AND as_integer IS NOT NULL))
    GROUP BY field_name
)
SELECT types.*, numbers[k] AS lower_bound, numbers[-k] AS upper_bound
FROM types LEFT JOIN sorted USING (field_name)
