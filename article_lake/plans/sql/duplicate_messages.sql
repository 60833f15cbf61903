-- Messages sent more than once with identical key and value bytes.
SELECT arg_min("partition", (timestamp, "partition", "offset")) AS first_partition,
       arg_min("offset", (timestamp, "partition", "offset")) AS first_offset,
       count(*) AS copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM news_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY key, value HAVING count(*) >= 2
