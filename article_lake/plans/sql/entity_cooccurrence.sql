-- Pairs of names found together in at least two current articles.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), ents AS (
  SELECT id, unnest(list_distinct(regexp_extract_all(description, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}'))) AS entity
  FROM cur
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS articles
FROM ents a JOIN ents b ON a.id = b.id AND a.entity < b.entity
GROUP BY ALL HAVING count(*) >= 2
