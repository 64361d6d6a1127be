-- Every record of every upload as a list of cells; record 0 is the header.
WITH files AS (
    SELECT file_id, regexp_extract_all(
        replace(regexp_replace(csv_text, '^\x{feff}', ''), chr(13) || chr(10), chr(10)),
        '("[^"]*"|[^"\n])+') AS records
    FROM movie_files
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM files
)
SELECT file_id, record_no, [
    if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
    FOR cell IN regexp_extract_all(record || ',', '(("[^"]*"|[^",])*),', 1)
] AS cells
FROM records
