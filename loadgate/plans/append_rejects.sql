-- uses: steps/reject_records
SELECT source_file, raw_record, error_reason FROM stg_rejects UNION ALL SELECT * FROM reject_records
