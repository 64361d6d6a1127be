-- uses: datasets/strict_verdicts
SELECT source_file, raw_record, error_reason FROM strict_verdicts WHERE error_reason <> ''
