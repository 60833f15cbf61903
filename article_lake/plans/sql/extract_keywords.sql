-- The five best TF-IDF terms (four letters or more) of every hot-log write.
WITH toks AS (
  SELECT write_seq, regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM hot_articles
), occ AS (
  SELECT write_seq, unnest(t) AS term FROM toks
), tf AS (
  SELECT write_seq, term, count(*) AS tf FROM occ WHERE length(term) >= 4 GROUP BY ALL
), df AS (
  SELECT term, count(*) AS docs FROM tf GROUP BY term
), n AS (SELECT count(*) AS n FROM hot_articles),
scored AS (
  SELECT write_seq, term, CAST(round(CAST(tf * ln((n.n + 1.0) / (docs + 1.0)) AS DECIMAL(38, 18)), 6) AS DOUBLE) AS score
  FROM tf JOIN df USING (term), n
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY write_seq ORDER BY score DESC, term ASC) AS r FROM scored
)
SELECT toks.write_seq, coalesce(list(term ORDER BY r) FILTER (WHERE r <= 5), []) AS keywords
FROM toks LEFT JOIN ranked USING (write_seq) GROUP BY toks.write_seq
