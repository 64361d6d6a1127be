-- uses: catalog/film_catalog
-- uses: catalog/latest_valid_records
SELECT fresh.* EXCLUDE (record_id, captured_at, rows_seen),
    if(staged_rows IS NULL, 'inserted', 'updated') AS outcome, record_id
FROM latest_valid_records AS fresh LEFT JOIN film_catalog USING (title, release_year)
UNION ALL
SELECT * EXCLUDE (staged_rows), 'kept', NULL
FROM film_catalog ANTI JOIN latest_valid_records USING (title, release_year)
