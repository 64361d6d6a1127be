-- uses: rejects/reject_messages
SELECT
    message,
    count(*) AS rejects,
    count(*) FILTER (messages <= 1) AS sole_cause,
    count(DISTINCT source_file) AS files,
    count(*) / (SELECT count(*) FROM stg_rejects) AS share,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen
FROM reject_messages
GROUP BY message
