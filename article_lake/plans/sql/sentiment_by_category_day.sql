-- Current articles per UTC publication day, normalised category and sentiment.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), toks AS (
  SELECT write_seq, published, category,
         regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM cur
), lex AS (
  SELECT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term, max(weight) AS weight FROM sentiment_lexicon GROUP BY 1
), occ AS (
  SELECT write_seq, unnest(t) AS term FROM toks
), sums AS (
  SELECT write_seq, sum(coalesce(weight, 0)) AS score FROM occ LEFT JOIN lex USING (term) GROUP BY write_seq
)
SELECT CAST(timezone('UTC', published) AS DATE) AS day,
       CASE
         WHEN category IS NULL OR lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) = '' THEN 'general'
         WHEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) IN
              ('politics','sports','technology','business','entertainment','health','science','general','other')
           THEN lower(regexp_replace(category, '^\s+|\s+$', '', 'g'))
         ELSE 'other' END AS category_norm,
       CASE WHEN len(t) = 0 THEN NULL WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
       count(*) AS articles
FROM toks LEFT JOIN sums USING (write_seq) GROUP BY ALL
