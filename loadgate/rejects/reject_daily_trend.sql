-- uses: rejects/reject_messages
WITH days AS (
    SELECT message, make_timestamp(epoch_us(created_at))::DATE AS reject_day, count(*) AS rejects
    FROM reject_messages WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT today.*,
    sum(if(today.reject_day - other.reject_day BETWEEN 0 AND 6, other.rejects, 0))::BIGINT
        AS last_7_days,
    sum(if(today.reject_day - other.reject_day BETWEEN 7 AND 13, other.rejects, 0))::BIGINT
        AS previous_7_days
FROM days AS today JOIN days AS other ON other.message = today.message
GROUP BY ALL
