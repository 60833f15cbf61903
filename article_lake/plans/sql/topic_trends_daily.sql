-- Current articles carrying each of their top-three taxonomy topics, per UTC publication day.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), toks AS (
  SELECT write_seq, CAST(timezone('UTC', published) AS DATE) AS day,
         regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+') AS t FROM cur
), tax AS (
  SELECT DISTINCT topic, lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS term FROM topic_taxonomy
), occ AS (
  SELECT write_seq, day, unnest(t) AS term FROM toks
), hits AS (
  SELECT write_seq, day, topic, count(*) AS hits FROM occ JOIN tax USING (term) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY write_seq ORDER BY hits DESC, topic ASC) AS r FROM hits
)
SELECT day, topic, count(*) AS articles FROM ranked WHERE r <= 3 GROUP BY ALL
