-- uses: steps/reject_log_wrap
SELECT source_file, count(*) AS row_count, count(*) AS distinct_ids, count(*) AS timed_rows
FROM reject_log_wrap
GROUP BY source_file
