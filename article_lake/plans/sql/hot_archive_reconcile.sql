-- Ids published from 2023-12-20 to 2024-01-01 (half-open) in only one of archive and hot table.
WITH a AS (
  SELECT DISTINCT lower(id) AS id FROM archive_articles
  WHERE id IS NOT NULL AND published >= TIMESTAMPTZ '2023-12-20 00:00:00+00' AND published < TIMESTAMPTZ '2024-01-01 00:00:00+00'
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) AS rn
    FROM hot_articles) WHERE rn = 1
), h AS (
  SELECT DISTINCT id FROM cur
  WHERE published >= TIMESTAMPTZ '2023-12-20 00:00:00+00' AND published < TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT id, 'hot' AS missing_from FROM a WHERE id NOT IN (SELECT id FROM h)
UNION ALL
SELECT id, 'archive' AS missing_from FROM h WHERE id NOT IN (SELECT id FROM a)
