WITH tables AS (
    SELECT moment, h.*, row_number() OVER (
        PARTITION BY moment, id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC NULLS LAST
    ) AS newest
    FROM hot_articles h, (VALUES (TIMESTAMPTZ '2024-01-28 00:00:00+00'), (TIMESTAMPTZ '2024-01-29 00:00:00+00')) t(moment)
    WHERE processing_timestamp IS NULL OR processing_timestamp < moment
), held AS (
    SELECT * FROM tables WHERE newest = 1 AND (published IS NULL OR published >= moment - INTERVAL 7 DAY)
), a AS (
    SELECT * FROM held WHERE moment = TIMESTAMPTZ '2024-01-28 00:00:00+00'
), b AS (
    SELECT * FROM held WHERE moment = TIMESTAMPTZ '2024-01-29 00:00:00+00'
), compared AS (
    SELECT coalesce(a.id, b.id) AS id,
        CASE WHEN a.newest IS NULL THEN 'insert' WHEN b.newest IS NULL THEN 'delete' ELSE 'update' END AS op,
        list_filter([
            CASE WHEN a.key IS DISTINCT FROM b.key THEN 'key' END,
            CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
            CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
            CASE WHEN a.author IS DISTINCT FROM b.author THEN 'author' END,
            CASE WHEN a.url IS DISTINCT FROM b.url THEN 'url' END,
            CASE WHEN a.published IS DISTINCT FROM b.published THEN 'published' END,
            CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
            CASE WHEN a.language IS DISTINCT FROM b.language THEN 'language' END,
            CASE WHEN a.tags IS DISTINCT FROM b.tags THEN 'tags' END
        ], lambda c: c IS NOT NULL) AS changed,
        b.key, b.title, b.description, b.author, b.url, b.published, b.category, b.language, b.tags
    FROM a FULL JOIN b ON a.id = b.id
)
SELECT * REPLACE (CASE op WHEN 'update' THEN changed ELSE [] END AS changed)
FROM compared WHERE op <> 'update' OR len(changed) > 0
