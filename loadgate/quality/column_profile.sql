-- uses: datasets/strict_cells
WITH tops AS (
    SELECT field_name, cell AS top_value, count(*) AS top_count
    FROM strict_cells
    WHERE cell IS NOT NULL
    GROUP BY field_name, cell
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, cell) = 1
), totals AS (
    SELECT
        field_name,
        count(*) AS row_count,
        count(*) FILTER (cell IS NULL) AS null_cells,
        count(cell) FILTER (is_blank) AS blank_cells,
        count(*) FILTER (NOT is_blank AND stripped <> cell) AS padded_cells,
        count(DISTINCT cell) AS distinct_values,
        min(length(cell))::INTEGER AS min_length,
        max(length(cell))::INTEGER AS max_length,
        avg(length(cell)) AS mean_length
    FROM strict_cells
    GROUP BY field_name
)
SELECT * FROM totals LEFT JOIN tops USING (field_name)
