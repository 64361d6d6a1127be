-- uses: datasets/strict_cells
SELECT record_id, field_name, cell
FROM strict_cells
WHERE is_blank AND field_name NOT IN ('genre', 'description', 'director', 'actors')
