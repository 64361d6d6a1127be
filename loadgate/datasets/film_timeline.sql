-- The distinct dated records whose title and year pass the strict rules.
-- uses: datasets/strict_verdicts
SELECT DISTINCT *
FROM strict_verdicts
WHERE captured_at IS NOT NULL AND m_title IS NULL AND m_release_year IS NULL
