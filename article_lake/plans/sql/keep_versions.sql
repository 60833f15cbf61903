-- The three newest writes of every id, version 1 being the newest.
SELECT write_seq, id, key, title, description, author, url, published, category,
       processing_timestamp, language, tags, CAST(rn AS INTEGER) AS version
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
  FROM hot_articles
) WHERE rn <= 3
