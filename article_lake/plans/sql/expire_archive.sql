-- Archive rows published on or after 2023-02-01 UTC, and rows without a date.
SELECT * FROM archive_articles
WHERE published IS NULL OR published >= TIMESTAMPTZ '2023-02-01 00:00:00+00'
