"""Stateful streaming jobs: running counts, hourly counts, trending tags and deduplication.

Aggregations run in Spark's state store, checkpointed with the query, so a restart neither loses
nor double-counts a message. Each micro-batch's changed rows are written under that batch's
label; a reader takes the latest row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from article_lake.functions import normalize_category_col, parse_tags_col
from article_lake.operators import ingest, lifecycle
from article_lake.policy import UTC
from article_lake.sources import sinks
from article_lake.sources.topic import TopicSource, read_stream
from article_lake.streaming.ingest import parse_stream, run_stream, stream_label


def _upsert_batches(path: str, checkpoint: str):
    """``foreachBatch`` writer: the batch's rows under its own label, replacing a retry. Batch numbers
    start again with a new checkpoint, so rows also carry the time at which the stream was started."""
    label, started = stream_label(checkpoint), dt.datetime.now(UTC)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        marked = batch.withColumns({"started": F.lit(started), "batch_id": F.lit(batch_id).cast("bigint")})
        sinks.append_batch(marked, path, f"{label}-{batch_id:08d}")

    return write


def _overwrite(path: str):
    """``foreachBatch`` writer for complete mode: the whole result replaces the last one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.snapshot_overwrite(batch, path)

    return write


def read_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest row per key of an upserted result."""
    rows = spark.read.parquet(path).drop("batch")
    return lifecycle.latest_by_key(rows, F.struct(*key), [F.desc("started"), F.desc("batch_id")]).drop("started", "batch_id")


def category_counts(stream: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Running messages and hot messages per normalised category (broken ones under general)."""
    rows = stream.withColumn("category_norm", normalize_category_col("category"))
    return rows.groupBy("category_norm").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(lifecycle.is_hot(as_of, days)).alias("hot")
    )


def start_category_counts(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, as_of: dt.datetime, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``out`` equal to the running category counts. The state is one row per category."""
    counts = category_counts(parse_stream(read_stream(spark, source)), as_of)
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite(out))
    return run_stream(writer, trigger)


def hourly_category_counts(stream: DataFrame) -> DataFrame:
    """Messages per one-hour window of ``published`` and normalised category.

    No watermark: an article published long before it arrives still counts in its own hour.
    The state holds one row per hour and category seen.
    """
    rows = stream.where(F.col("published").isNotNull()).withColumn("category_norm", normalize_category_col("category"))
    counts = rows.groupBy(F.window("published", "1 hour"), "category_norm").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "category_norm", "messages"
    )


def start_hourly_counts(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert hourly category counts into ``out`` as they change."""
    counts = hourly_category_counts(parse_stream(read_stream(spark, source)))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_batches(out, checkpoint))
    return run_stream(writer, trigger)


def tag_window_counts(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Messages per sliding window (one hour, every 15 minutes, on arrival time) and tag.

    A tag counts once per message. With ``watermark`` the state of old windows is dropped,
    at the price of ignoring messages that arrive later than that.
    """
    if watermark:
        stream = stream.withWatermark("timestamp", watermark)
    tags = F.array_distinct(F.transform(parse_tags_col("tags"), F.lower))
    rows = stream.select("timestamp", F.explode(tags).alias("tag"))
    counts = rows.groupBy(F.window("timestamp", "1 hour", "15 minutes"), "tag").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tag", "messages"
    )


def start_tag_counts(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, watermark: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert sliding-window tag counts into ``out`` as they change."""
    counts = tag_window_counts(parse_stream(read_stream(spark, source)), watermark)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_batches(out, checkpoint))
    return run_stream(writer, trigger)


def trending(counts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` tags with most messages in each window, ties by tag."""
    w = Window.partitionBy("window_start").orderBy(F.desc("messages"), F.asc("tag"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", "tag", "messages", "rank")


def first_messages(stream: DataFrame) -> DataFrame:
    """Per adjusted id (trimmed, lower-cased, non-empty), its first message by broker time,
    partition and offset. A minimum is order-free, so the result does not depend on batching. The
    message also carries the time of the batch that brought it, as ``seen``."""
    adjusted = F.lower(F.trim(F.col("id")))
    rows = stream.withColumn("id", adjusted).where(F.col("id").isNotNull() & (F.col("id") != ""))
    payload = [c for c in rows.columns if c not in ("timestamp", "partition", "offset", "id")]
    first = F.min(F.struct("timestamp", "partition", "offset", "seen", *payload)).alias("first")
    return rows.withColumn("seen", F.current_timestamp()).groupBy("id").agg(first)


def start_dedup(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the first message of every id to ``out``; the state holds one row per id.

    An id is written again only if an earlier message of it arrives late.
    """
    firsts = first_messages(parse_stream(read_stream(spark, source))).where(F.col("first.seen") == F.current_timestamp())
    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_upsert_batches(out, checkpoint))
    return run_stream(writer, trigger)


def read_first_messages(spark: SparkSession, path: str) -> DataFrame:
    """The deduplicated messages: one row per id."""
    rows = spark.read.parquet(path).groupBy("id").agg(F.min("first").alias("first"))
    return rows.select(
        "first.partition", "first.offset", "first.key", "id", "first.title", "first.description", "first.author",
        "first.url", "first.published", "first.category", "first.language", "first.tags", "first.processing_timestamp",
    )


def start_rejected(
    spark: SparkSession, source: TopicSource, out: str, checkpoint: str, require_uuid: bool = True, trigger: dict | None = None
) -> StreamingQuery:
    """Append every message that fails validation to the quarantine folder ``out``.

    The file sink commits each batch once, so a restart neither loses nor repeats rows.
    """
    decoded = ingest.decode_kv(read_stream(spark, source))
    parsed = ingest.parse_payload(decoded.withColumn("_value", F.col("value")))
    checked = ingest.validate_articles(parsed, require_uuid).where(~F.col("valid"))
    rows = checked.select("partition", "offset", "key", "errors", F.col("_value").alias("value"))
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger)
