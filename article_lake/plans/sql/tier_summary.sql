-- Archive rows per age tier and normalised category.
SELECT CASE
    WHEN published IS NULL THEN 'unknown'
    WHEN published >= TIMESTAMPTZ '2024-01-25 00:00:00+00' THEN 'hot'
    WHEN published >= TIMESTAMPTZ '2024-01-02 00:00:00+00' THEN 'warm'
    WHEN published >= TIMESTAMPTZ '2023-02-01 00:00:00+00' THEN 'cold'
    ELSE 'expired' END AS tier,
  CASE
    WHEN category IS NULL OR lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) = '' THEN 'general'
    WHEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) IN
         ('politics','sports','technology','business','entertainment','health','science','general','other')
      THEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
    ELSE 'other' END AS category_norm,
  count(*) AS rows
FROM archive_articles GROUP BY ALL
