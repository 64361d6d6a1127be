-- uses: steps/reject_defaults
WITH entries AS (
    SELECT *, bool_and(error_reason IS NOT NULL) OVER (PARTITION BY batch_id) AS is_stored
    FROM reject_defaults
)
SELECT entry_id, batch_id, is_stored, source_file, raw_record, error_reason,
    if(json_type(raw_record) = 'OBJECT', len(json_keys(raw_record))::INTEGER, NULL) AS payload_keys
FROM entries WHERE is_stored
UNION ALL BY NAME
SELECT entry_id, batch_id, is_stored FROM entries WHERE NOT is_stored
