-- uses: datasets/strict_clean
SELECT * EXCLUDE (record_id, source_file, feed, captured_at, arrived_at) FROM strict_clean
