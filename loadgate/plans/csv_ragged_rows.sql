-- uses: sources/csv_records
SELECT
    file_id, record.record_no,
    len(header.cells)::INTEGER AS expected_cells,
    len(record.cells)::INTEGER AS found_cells,
    if(found_cells > expected_cells, array_to_string(record.cells[expected_cells + 1:], '|'), NULL)
        AS surplus_text
FROM csv_records AS record JOIN csv_records AS header USING (file_id)
WHERE header.record_no = 0 AND found_cells <> expected_cells
