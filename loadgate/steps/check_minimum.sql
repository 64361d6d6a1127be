-- uses: datasets/strict_failures
SELECT * EXCLUDE (feed) FROM strict_failures WHERE message LIKE '% must be %'
