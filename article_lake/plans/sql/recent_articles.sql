-- The ten newest current articles.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), ranked AS (
  SELECT id, published, title, CAST(row_number() OVER (ORDER BY published DESC, id ASC) AS BIGINT) AS position
  FROM cur WHERE id IS NOT NULL AND published IS NOT NULL
)
SELECT * FROM ranked WHERE position <= 10
