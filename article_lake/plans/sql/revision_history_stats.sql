-- Per id written twice or more: versions, time span, distinct titles, moved publication.
SELECT id, count(*) AS versions, min(processing_timestamp) AS first_processed,
       max(processing_timestamp) AS last_processed, count(DISTINCT title) AS titles,
       count(DISTINCT published) > 1 AS published_moved
FROM hot_articles GROUP BY id HAVING count(*) >= 2
