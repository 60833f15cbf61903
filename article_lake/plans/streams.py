"""The streaming jobs run over the stored topic: each starts from the earliest offsets,
processes what is available, stops, and returns what its sinks hold."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from article_lake import settings as from_settings
from article_lake.plans import REPORT_DATE
from article_lake.plans.ingest_jobs import read_ingested
from article_lake.schemas import ENRICHMENT, HOT_ROW, INGESTED
from article_lake.session import run_folder, use_utc
from article_lake.sources import sinks
from article_lake.sources.tables import read_table, table_path
from article_lake.sources.topic import TopicSource
from article_lake.streaming import aggregates
from article_lake.streaming import enrich as stream_enrich
from article_lake.streaming.ingest import (
    HotEnrichment,
    IngestPolicy,
    IngestSinks,
    await_stream,
    read_hot_table,
    start_ingest,
)


def topic_source(tables: str, max_files: int | None = None) -> TopicSource:
    """The stored topic as a file stream."""
    return TopicSource(path=table_path(tables, "news_messages"), max_per_trigger=max_files)


#: A week in the hot table, and every enricher on.
LIVE_SETTINGS = {
    "retention": {"hot_data_days": 7},
    "enrichment": {"enabled": True, "entities": True, "sentiment": True, "topics": True, "keywords": True},
}


def _folders(spark: SparkSession, job: str) -> dict[str, str]:
    root = run_folder(spark, job)
    return {name: os.path.join(root, name) for name in ("archive", "snapshot", "hot", "metrics", "out", "checkpoint")}


def run_ingest(
    spark: SparkSession, tables: str, job: str, as_of: dt.datetime | None = None, settings: Mapping[str, Any] | None = None
) -> dict[str, str]:
    """Run the live ingest job with all sinks over the stored topic; returns the sink paths.

    ``settings`` gives the hot window and switches enrichment of the hot table on."""
    use_utc(spark)
    paths = _folders(spark, job)
    sinks.create_archive(spark, paths["archive"], INGESTED)
    targets = IngestSinks(
        archive=paths["archive"], snapshot=paths["snapshot"], hot=paths["hot"], metrics=paths["metrics"]
    )
    policy = IngestPolicy(retention=from_settings.retention(settings or {}), as_of=as_of)
    enriched = settings and HotEnrichment(
        from_settings.enrichment(settings), *(read_table(spark, tables, t) for t in ("sentiment_lexicon", "topic_taxonomy", "keyword_doc_freq"))
    )
    query = start_ingest(spark, topic_source(tables), targets, paths["checkpoint"], policy, enriched=enriched or None)
    await_stream(query)
    return paths


def stream_ingest_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The archive after streaming the whole topic through the live job."""
    return read_ingested(spark, run_ingest(spark, tables, "stream_ingest")["archive"])


def stream_hot_upsert(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """The hot table after streaming the whole topic, with the hot window fixed at ``as_of``."""
    paths = run_ingest(spark, tables, "stream_hot", as_of)
    hot = read_hot_table(spark, paths["hot"])
    return hot.select(
        "id", "key", "title", "description", "author", "url", "published", "category", "language", "tags",
        "processing_timestamp",
    )


def live_job_from_settings(
    spark: SparkSession, tables: str, settings: Mapping[str, Any] = LIVE_SETTINGS, as_of: dt.datetime = REPORT_DATE
) -> DataFrame:
    """The enriched hot table after streaming the whole topic through the live job that ``settings`` describe."""
    paths = run_ingest(spark, tables, "live_job", as_of, settings)
    return read_hot_table(spark, paths["hot"], enriched=True).select(*HOT_ROW.fieldNames(), *ENRICHMENT.fieldNames())


def stream_batch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The metrics table of the live job: one row per non-empty micro-batch."""
    paths = run_ingest(spark, tables, "stream_metrics")
    return spark.read.parquet(paths["metrics"]).drop("batch")


def snapshot_last_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The dataset holding the last non-empty micro-batch of the live job."""
    paths = run_ingest(spark, tables, "stream_snapshot")
    return spark.read.parquet(paths["snapshot"])


def stream_category_counts(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Running messages and hot messages per normalised category."""
    use_utc(spark)
    paths = _folders(spark, "stream_category_counts")
    await_stream(aggregates.start_category_counts(spark, topic_source(tables), paths["out"], paths["checkpoint"], as_of))
    return spark.read.parquet(paths["out"])


def stream_hourly_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly article counts per category by publication time, late articles included."""
    use_utc(spark)
    paths = _folders(spark, "stream_hourly_counts")
    await_stream(aggregates.start_hourly_counts(spark, topic_source(tables), paths["out"], paths["checkpoint"]))
    return aggregates.read_latest(spark, paths["out"], ["window_start", "category_norm"])


def stream_trending_tags(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The top tags of every sliding hour of arrivals."""
    use_utc(spark)
    paths = _folders(spark, "stream_trending_tags")
    await_stream(aggregates.start_tag_counts(spark, topic_source(tables), paths["out"], paths["checkpoint"]))
    counts = aggregates.read_latest(spark, paths["out"], ["window_start", "tag"])
    return aggregates.trending(counts, n)


def stream_dedup_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The first message of every article id."""
    use_utc(spark)
    paths = _folders(spark, "stream_dedup")
    await_stream(aggregates.start_dedup(spark, topic_source(tables), paths["out"], paths["checkpoint"]))
    return aggregates.read_first_messages(spark, paths["out"])


def stream_rejected_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages that fail validation, as the quarantine folder holds them."""
    use_utc(spark)
    paths = _folders(spark, "stream_rejected")
    await_stream(aggregates.start_rejected(spark, topic_source(tables), paths["out"], paths["checkpoint"]))
    return spark.read.parquet(paths["out"])


def stream_enrich_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Enrichment of every valid message, with fixed keyword document frequencies."""
    use_utc(spark)
    paths = _folders(spark, "stream_enrich")
    query = stream_enrich.start_enrich(
        spark,
        topic_source(tables),
        read_table(spark, tables, "sentiment_lexicon"),
        read_table(spark, tables, "topic_taxonomy"),
        read_table(spark, tables, "keyword_doc_freq"),
        paths["out"],
        paths["checkpoint"],
    )
    await_stream(query)
    return stream_enrich.read_enriched(spark, paths["out"])
