-- uses: sources/csv_records
WITH headers AS (
    SELECT
        movie_files.file_id, csv_text, coalesce(cells, []) AS header,
        list_filter(header, lambda name, place: list_position(header, name) = place) AS names,
        ['Rank', 'Title', 'Genre', 'Description', 'Director', 'Actors', 'Year', 'Runtime (Minutes)',
            'Rating', 'Votes', 'Revenue (Millions)', 'Metascore'] AS expected,
        [name FOR name IN expected IF name NOT IN names] AS missing
    FROM movie_files
    LEFT JOIN csv_records ON csv_records.file_id = movie_files.file_id AND record_no = 0
)
SELECT
    file_id,
    len(header)::INTEGER AS column_count,
    coalesce(array_to_string(missing, '|'), '') AS missing_names,
    coalesce(array_to_string([n FOR n IN names IF n NOT IN expected], '|'), '') AS extra_names,
    coalesce(array_to_string([n FOR n IN names IF len([h FOR h IN header IF h = n]) > 1], '|'), '')
        AS repeated_names,
    [n FOR n IN names IF n IN expected] <> [n FOR n IN expected IF n IN names] AS is_reordered,
    coalesce(starts_with(csv_text, chr(65279)), false) AS has_bom,
    list_has_all(['Genre', 'Description', 'Director', 'Actors'], missing) AS is_loadable
FROM headers
