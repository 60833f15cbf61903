-- Per topic partition, offsets between the least and greatest never seen.
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM news_messages GROUP BY "partition"
