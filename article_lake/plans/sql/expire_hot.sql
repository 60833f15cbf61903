-- The current hot table after dropping articles published before 2024-01-25 (null dates stay).
SELECT write_seq, id, key, title, description, author, url, published, category,
       processing_timestamp, language, tags
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
  FROM hot_articles
) WHERE rn = 1 AND (published IS NULL OR published >= TIMESTAMPTZ '2024-01-25 00:00:00+00')
