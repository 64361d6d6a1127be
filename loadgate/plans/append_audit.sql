-- uses: steps/reject_log_wrap
SELECT * FROM reject_log_wrap
