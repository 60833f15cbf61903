-- URLs stored under two or more distinct id strings.
SELECT url, count(DISTINCT id) AS ids, count(*) AS rows, list_sort(list(DISTINCT id)) AS id_list
FROM archive_articles WHERE url IS NOT NULL AND id IS NOT NULL
GROUP BY url HAVING count(DISTINCT id) >= 2
