"""Schemas of the article in its several forms."""

from pyspark.sql import types as T

#: The ten JSON fields of a message value, all nullable.
PAYLOAD_FIELDS = (
    "id", "title", "description", "author", "url", "published",
    "category", "language", "tags", "processing_timestamp",
)

PAYLOAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("processing_timestamp", T.TimestampType()),
])

#: Fields that a valid article must carry (non-null), in the order errors are reported.
REQUIRED_FIELDS = ("id", "title", "description", "url", "published", "language")

#: A Kafka-shaped message record.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The flattened archive row: the message key plus the payload.
ARCHIVE = T.StructType([T.StructField("key", T.StringType())] + PAYLOAD.fields)

#: Archive columns of the ingest job, which also keeps the message position.
INGESTED = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + ARCHIVE.fields
)

#: The hot table's write log.
HOT_LOG = T.StructType([
    T.StructField("write_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("processing_timestamp", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

#: The hot row as the hot table holds it (tags as a list).
HOT_ROW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("processing_timestamp", T.TimestampType()),
])

#: A row of the master table of all stores.
MASTER = T.StructType(HOT_ROW.fields + [T.StructField("content", T.StringType()), T.StructField("origin", T.StringType())])

#: A row of the live job's hot table: the hot row with its arrival time and message position.
HOT_ARRIVAL = T.StructType(HOT_ROW.fields + [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

#: The older article layout.
LEGACY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

#: Columns that enrichment adds.
ENRICHMENT = T.StructType([
    T.StructField("entities", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("readability_score", T.DoubleType()),
])

#: A row of the live job's hot table with its enrichment.
ENRICHED_ARRIVAL = T.StructType(HOT_ARRIVAL.fields + ENRICHMENT.fields)

#: One row of the storage-metrics table.
STORAGE_METRICS = T.StructType([
    T.StructField("total_articles", T.LongType()),
    T.StructField("hot_count", T.LongType()),
    T.StructField("archive_count", T.LongType()),
    T.StructField("last_processed", T.TimestampType()),
    T.StructField("processing_time_ms", T.DoubleType()),
])
