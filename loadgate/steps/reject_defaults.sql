WITH entries AS (
    SELECT entry_id, batch_id, TRY_CAST(reject_json AS JSON) AS parsed,
        CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS entry
    FROM pending_rejects
)
SELECT
    entry_id, batch_id, entry ->> 'source_file' AS source_file,
    CASE list_contains(json_keys(entry), 'raw_record')
        WHEN true THEN coalesce((entry -> 'raw_record')::VARCHAR, 'null')
        WHEN false THEN '{}' END AS raw_record,
    CASE list_contains(json_keys(entry), 'error_reason')
        WHEN true THEN entry ->> 'error_reason'
        WHEN false THEN 'Unknown error' END AS error_reason
FROM entries
