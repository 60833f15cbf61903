-- Up to three taxonomy topics of every hot-log write, by token hits, then topic name.
WITH toks AS (
  SELECT write_seq, regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM hot_articles
), tax AS (
  SELECT DISTINCT topic, lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term FROM topic_taxonomy
), occ AS (
  SELECT write_seq, unnest(t) AS term FROM toks
), hits AS (
  SELECT write_seq, topic, count(*) AS hits FROM occ JOIN tax USING (term) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY write_seq ORDER BY hits DESC, topic ASC) AS r FROM hits
)
SELECT toks.write_seq, coalesce(list(topic ORDER BY r) FILTER (WHERE r <= 3), []) AS topics
FROM toks LEFT JOIN ranked USING (write_seq) GROUP BY toks.write_seq
