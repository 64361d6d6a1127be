-- uses: datasets/strict_cells
SELECT record_id, field_name, cell
FROM strict_cells
WHERE NOT is_blank AND as_number IS NULL AND field_name IN ('rating', 'revenue_millions')
