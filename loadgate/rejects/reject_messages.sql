-- One row per stored reject and each of its different messages.
WITH split AS (
    SELECT *,
        list_distinct([m FOR m IN split(coalesce(error_reason, ''), '; ') IF m <> '']) AS found
    FROM stg_rejects
)
SELECT reject_id, source_file, created_at, len(found) AS messages,
    unnest(if(len(found) = 0, ['Unknown error'], found)) AS message
FROM split
