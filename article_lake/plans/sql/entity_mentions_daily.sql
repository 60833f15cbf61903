-- The ten names found in most current articles per UTC publication day, ties by name.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), ents AS (
  SELECT CAST(timezone('UTC', published) AS DATE) AS day,
         unnest(list_distinct(regexp_extract_all(description, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}'))) AS entity
  FROM cur
), counts AS (
  SELECT day, entity, count(*) AS articles FROM ents GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY articles DESC, entity ASC) AS INTEGER) AS rank FROM counts
)
SELECT day, entity, articles, rank FROM ranked WHERE rank <= 10
