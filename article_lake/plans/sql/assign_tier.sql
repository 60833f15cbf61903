-- Every archive row with its age tier at 2024-02-01 UTC.
SELECT *, CASE
    WHEN published IS NULL THEN 'unknown'
    WHEN published >= TIMESTAMPTZ '2024-01-25 00:00:00+00' THEN 'hot'
    WHEN published >= TIMESTAMPTZ '2024-01-02 00:00:00+00' THEN 'warm'
    WHEN published >= TIMESTAMPTZ '2023-02-01 00:00:00+00' THEN 'cold'
    ELSE 'expired' END AS tier
FROM archive_articles
