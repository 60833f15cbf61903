-- Every archive row, with its UTC publication day.
SELECT *, CAST(timezone('UTC', published) AS DATE) AS published_day FROM archive_articles
