"""The live ingest job: topic to archive, last-batch snapshot, hot table and metrics."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from article_lake.functions import parse_tags_col
from article_lake.operators import enrichment, ingest, lifecycle, metrics
from article_lake.policy import UTC, Enrichment, Retention, utc
from article_lake.schemas import ENRICHED_ARRIVAL, HOT_ARRIVAL, INGESTED
from article_lake.sources import sinks
from article_lake.sources.topic import TopicSource, read_stream

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSinks:
    """Where each micro-batch goes. Only ``archive`` is required."""

    archive: str
    snapshot: str | None = None
    snapshot_format: str = "parquet"
    hot: str | None = None
    metrics: str | None = None
    quarantine: str | None = None


@dataclass(frozen=True)
class IngestPolicy:
    """How batches are judged. ``as_of`` fixes the hot window's clock (tests, replays); by
    default each batch uses its own processing time. ``validate`` sends only valid rows on
    and rejected rows to the quarantine sink."""

    retention: Retention = Retention()
    as_of: dt.datetime | None = None
    validate: bool = False
    require_uuid: bool = False


@dataclass(frozen=True)
class HotEnrichment:
    """Enrichment of rows on their way into the hot table: the switches and the tables that enrichers need.
    Keyword frequencies come from ``doc_freq``, so a row's result does not depend on its batch."""

    flags: Enrichment
    lexicon: DataFrame
    taxonomy: DataFrame
    doc_freq: DataFrame


def parse_stream(stream: DataFrame) -> DataFrame:
    """Decode and parse the stream; keeps the message position and the broker time."""
    return ingest.parse_messages(stream, keep=("partition", "offset", "timestamp"))


def stream_label(checkpoint: str) -> str:
    """A label of the stream that survives restarts: batch ids start again with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def route_batches(sinks_: IngestSinks, policy: IngestPolicy, label: str, enriched: HotEnrichment | None = None):
    """The ``foreachBatch`` function of the ingest job.

    For a non-empty batch: stamp the processing time, append every row to the archive,
    replace the snapshot, enrich hot rows if asked to, upsert them, and record counts, which the
    archive write yields. An empty batch writes nothing. A write error is raised, so the batch is
    retried rather than lost.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if skip_empty_batch(batch):
            log.info("batch %s is empty; nothing written", batch_id)
            return
        started = time.perf_counter()
        now = dt.datetime.now(UTC)
        as_of = utc(policy.as_of) if policy.as_of else now
        tag = f"{label}-{batch_id:08d}"
        rows = ingest.stamp_processing_time(batch, now).persist()
        try:
            archived = rows
            if policy.validate:
                checked = ingest.validate_articles(rows, policy.require_uuid)
                if sinks_.quarantine:
                    rejected = checked.where(~F.col("valid")).drop("valid")
                    sinks.append_batch(rejected, sinks_.quarantine, tag)
                archived = checked.where("valid").drop("valid", "errors")
            hot = lifecycle.is_hot(as_of, policy.retention.hot_days)
            entry = (F.size(ingest.validation_errors(require_uuid=True)) == 0) & hot
            seen = Observation()
            counted = archived.observe(seen, F.count(F.lit(1)).alias("total"), F.count_if(entry if sinks_.hot else hot).alias("hot"))
            sinks.archive_append(counted.select(*INGESTED.fieldNames()), sinks_.archive, tag)
            if sinks_.snapshot:
                sinks.snapshot_overwrite(archived.drop("timestamp"), sinks_.snapshot, sinks_.snapshot_format)
            if sinks_.hot:
                hot_rows = rows.where(entry).withColumn("id", F.lower("id")).withColumn("tags", parse_tags_col("tags"))
                columns = HOT_ARRIVAL
                if enriched:
                    columns, key = ENRICHED_ARRIVAL, ("partition", "offset")
                    hot_rows = enrichment.enrich(hot_rows, enriched.lexicon, enriched.taxonomy, key, enriched.flags, enriched.doc_freq)
                sinks.hot_upsert(hot_rows.select(*columns.fieldNames()), sinks_.hot, tag)
            total, hot_n = (seen.get.get(name) or 0 for name in ("total", "hot"))
            log.info("batch %s: %s rows, %s hot", batch_id, total, hot_n)
            if sinks_.metrics:
                elapsed = (time.perf_counter() - started) * 1000.0
                row = metrics.storage_metrics(total, hot_n, total, now, elapsed, batch.sparkSession)
                sinks.append_batch(row.withColumn("batch_id", F.lit(batch_id).cast("bigint")), sinks_.metrics, tag)
        finally:
            rows.unpersist()

    return process


def skip_empty_batch(batch: DataFrame) -> bool:
    """True for an empty batch, which writes nothing, so the last snapshot survives."""
    return batch.isEmpty()


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    sinks_: IngestSinks,
    checkpoint: str,
    policy: IngestPolicy = IngestPolicy(),
    trigger: dict | None = None,
    name: str = "news_ingest",
    enriched: HotEnrichment | None = None,
) -> StreamingQuery:
    """Start the ingest job. Refuses to start when the archive table is missing.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "10
    seconds"}``; the default processes what is available and stops.
    """
    sinks.require_table(spark, sinks_.archive)
    stream = parse_stream(read_stream(spark, source))
    writer = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(route_batches(sinks_, policy, stream_label(checkpoint), enriched))
    )
    return run_stream(writer, trigger)


def run_stream(writer, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with ``trigger`` (default: everything available, then stop)."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def await_stream(query: StreamingQuery) -> None:
    """Wait for a query to finish; stop it if waiting is interrupted, and surface its error."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_hot_table(spark: SparkSession, path: str, enriched: bool = False) -> DataFrame:
    """The hot table as it stands: per id, the row of the newest arrival, with its enrichment if asked for."""
    return sinks.hot_scan(spark, path, schema=ENRICHED_ARRIVAL if enriched else HOT_ARRIVAL)
