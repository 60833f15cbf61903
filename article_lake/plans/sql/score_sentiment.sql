-- Sum of lexicon weights over every hot-log write's tokens, and its label.
WITH toks AS (
  SELECT write_seq, regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM hot_articles
), lex AS (
  SELECT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term, max(weight) AS weight FROM sentiment_lexicon GROUP BY 1
), occ AS (
  SELECT write_seq, unnest(t) AS term FROM toks
), sums AS (
  SELECT write_seq, sum(coalesce(weight, 0)) AS score FROM occ LEFT JOIN lex USING (term) GROUP BY write_seq
)
SELECT toks.write_seq,
       CASE WHEN len(t) = 0 THEN NULL WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
       CASE WHEN len(t) = 0 THEN NULL ELSE CAST(score AS BIGINT) END AS score
FROM toks LEFT JOIN sums USING (write_seq)
