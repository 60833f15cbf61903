-- The ten newest current articles of each normalised category.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), norm AS (
  SELECT *, CASE
      WHEN category IS NULL OR lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) = '' THEN 'general'
      WHEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) IN
           ('politics','sports','technology','business','entertainment','health','science','general','other')
        THEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
      ELSE 'other' END AS category_norm
  FROM cur WHERE published IS NOT NULL
), ranked AS (
  SELECT category_norm, CAST(row_number() OVER (PARTITION BY category_norm ORDER BY published DESC, id ASC) AS INTEGER) AS position,
         id, published, title
  FROM norm
)
SELECT * FROM ranked WHERE position <= 10
