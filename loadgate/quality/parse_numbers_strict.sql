-- uses: datasets/strict_cells
SELECT cell, count(*) AS occurrences, is_blank, as_integer, as_number
FROM strict_cells
WHERE cell IS NOT NULL
    AND field_name NOT IN ('title', 'genre', 'description', 'director', 'actors')
GROUP BY ALL
