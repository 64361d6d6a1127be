-- uses: rejects/reject_messages
WITH stated AS (
    SELECT reject_id, message, count(*) OVER (PARTITION BY message) AS rejects
    FROM reject_messages WHERE messages > 0
)
SELECT a.message AS message_a, b.message AS message_b, count(*) AS together,
    a.rejects AS rejects_a, b.rejects AS rejects_b,
    count(*) * (SELECT count(*) FROM stg_rejects) / (a.rejects * b.rejects) AS lift
FROM stated AS a JOIN stated AS b ON a.reject_id = b.reject_id AND a.message < b.message
GROUP BY a.message, b.message, a.rejects, b.rejects
