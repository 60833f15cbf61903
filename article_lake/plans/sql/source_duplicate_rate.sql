-- Per source, the share of messages that repeat an earlier one byte for byte.
WITH ordered AS (
  SELECT key, octet_length(value) > 0 AND row_number() OVER (
    PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") > 1 AS repeated
  FROM news_messages
)
SELECT decode(key) AS key, count(*) AS messages, count(*) FILTER (WHERE repeated) AS repeats,
  repeats / messages AS repeat_share
FROM ordered GROUP BY 1
