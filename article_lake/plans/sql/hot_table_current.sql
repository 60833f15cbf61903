-- The newest write of every id: greatest processing time, then greatest log sequence.
SELECT write_seq, id, key, title, description, author, url, published, category,
       processing_timestamp, language, tags
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
  FROM hot_articles
) WHERE rn = 1
