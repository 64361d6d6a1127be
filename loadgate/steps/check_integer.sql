-- uses: datasets/strict_cells
SELECT record_id, field_name, cell
FROM strict_cells
WHERE NOT is_blank AND as_integer IS NULL
    AND field_name IN ('rank_num', 'release_year', 'runtime_minutes', 'votes', 'metascore')
