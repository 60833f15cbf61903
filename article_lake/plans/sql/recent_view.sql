-- Current articles with an id and publication time, numbered newest first, ties by id.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
)
SELECT id, published, title, category,
       CAST(row_number() OVER (ORDER BY published DESC, id ASC) AS BIGINT) AS position
FROM cur WHERE id IS NOT NULL AND published IS NOT NULL
