-- Ids stored more than once, with the number of distinct whole rows among the copies.
WITH whole AS (
  SELECT id, count(*) AS n, min(processing_timestamp) AS lo, max(processing_timestamp) AS hi
  FROM archive_articles WHERE id IS NOT NULL
  GROUP BY key, id, title, description, author, url, published, category, language, tags, processing_timestamp
)
SELECT id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, min(lo) AS first_processed, max(hi) AS last_processed
FROM whole GROUP BY id HAVING sum(n) > 1
