-- Validity periods of hot articles: one row per run of equal neighbouring writes.
WITH counting AS (
  SELECT * FROM hot_articles
  QUALIFY row_number() OVER (PARTITION BY id, processing_timestamp ORDER BY write_seq DESC) = 1
), compared AS (
  SELECT *, struct_pack(key, title, description, author, url, published, category, language, tags) AS content,
    lag(content) OVER w AS earlier, row_number() OVER w AS n
  FROM counting WINDOW w AS (PARTITION BY id ORDER BY processing_timestamp ASC NULLS FIRST)
)
SELECT write_seq, processing_timestamp AS valid_from,
  lead(processing_timestamp) OVER (PARTITION BY id ORDER BY processing_timestamp ASC NULLS FIRST) AS valid_to,
  id, key, title, description, author, url, published, category, language, tags
FROM (SELECT * FROM compared WHERE n = 1 OR content IS DISTINCT FROM earlier)
