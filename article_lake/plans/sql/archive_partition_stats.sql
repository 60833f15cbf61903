-- Size and content of every day-and-category partition of the archive.
SELECT CAST(timezone('UTC', published) AS DATE) AS published_day, category, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids, min(published) AS min_published, max(published) AS max_published
FROM archive_articles GROUP BY ALL
