-- uses: datasets/strict_cells
SELECT
    feed, field_name,
    regexp_replace(regexp_replace(coalesce(cell, ''), '[A-Za-z]+', 'a', 'g'), '\d+', '9', 'g')
        AS shape,
    count(*) AS cell_count,
    count(*) / sum(count(*)) OVER (PARTITION BY feed, field_name) AS share,
    min(coalesce(cell, '')) AS example
FROM strict_cells
WHERE field_name NOT IN ('title', 'genre', 'description', 'director', 'actors')
GROUP BY feed, field_name, shape
