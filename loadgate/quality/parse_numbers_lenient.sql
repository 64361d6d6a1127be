-- uses: quality/parse_numbers_strict
WITH cells AS (
    SELECT cell, occurrences, regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare
    FROM parse_numbers_strict
)
SELECT
    cell, occurrences, trim(cell, ' ') = '' AS is_blank,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+|\d*\.\d*)')
        THEN TRY_CAST(regexp_replace(bare, '^([+-]?)(\d*).*', '\10\2') AS INTEGER)
    END AS as_integer,
    CASE WHEN regexp_full_match(bare,
        '(?i)nan|[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[fd]?)')
        THEN regexp_replace(bare, '([\d.])[fFdD]$', '\1')::FLOAT END AS as_number
FROM cells
