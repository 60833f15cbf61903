-- Older-layout articles in the current layout.
SELECT CAST(NULL AS VARCHAR) AS key, id, title, coalesce(summary, content) AS description, author, url,
       published_at AS published, category, language, tags, CAST(NULL AS TIMESTAMPTZ) AS processing_timestamp,
       source, content
FROM legacy_articles
