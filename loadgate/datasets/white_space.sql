-- The characters that the strict profile strips from both ends of a cell.
SELECT string_agg(chr(code::INTEGER), '') AS chars
FROM range(1, 12289) AS codes (code)
WHERE regexp_matches(chr(code::INTEGER), '[\t-\r\x1c-\x1f\x{85}\p{Z}]')
