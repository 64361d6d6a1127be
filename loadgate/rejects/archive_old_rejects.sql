SELECT
    reject_id,
    if(created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AND is_fixed IS NULL, 'archive', 'live')
        AS stored_in,
    if(stored_in = 'archive', strftime(make_timestamp(epoch_us(created_at)), '%Y-%m'), NULL)
        AS archive_month,
    source_file, raw_record, error_reason, created_at
FROM stg_rejects
LEFT JOIN (SELECT DISTINCT reject_id, true AS is_fixed FROM reject_fixes) USING (reject_id)
