-- Archive rows published in June 2023, half-open.
SELECT * FROM archive_articles
WHERE published >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND published < TIMESTAMPTZ '2023-07-01 00:00:00+00'
