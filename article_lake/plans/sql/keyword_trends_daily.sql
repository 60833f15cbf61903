-- The ten keywords carried by most current articles per UTC publication day, with TF-IDF
-- computed over the current table's rows.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), toks AS (
  SELECT write_seq, CAST(timezone('UTC', published) AS DATE) AS day,
         regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM cur
), occ AS (
  SELECT write_seq, unnest(t) AS term FROM toks
), tf AS (
  SELECT write_seq, term, count(*) AS tf FROM occ WHERE length(term) >= 4 GROUP BY ALL
), df AS (
  SELECT term, count(*) AS docs FROM tf GROUP BY term
), n AS (SELECT count(*) AS n FROM cur),
scored AS (
  SELECT write_seq, term,
         CAST(round(CAST(tf * ln((n.n + 1.0) / (docs + 1.0)) AS DECIMAL(38, 18)), 6) AS DOUBLE) AS score
  FROM tf JOIN df USING (term), n
), top AS (
  SELECT write_seq, term FROM (
    SELECT *, row_number() OVER (PARTITION BY write_seq ORDER BY score DESC, term ASC) AS r FROM scored
  ) WHERE r <= 5
), counts AS (
  SELECT day, term AS keyword, count(*) AS articles FROM top JOIN toks USING (write_seq) GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY articles DESC, keyword ASC) AS INTEGER) AS rank FROM counts
)
SELECT day, keyword, articles, rank FROM ranked WHERE rank <= 10
