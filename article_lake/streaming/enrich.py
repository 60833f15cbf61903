"""Enrichment of valid articles as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from article_lake.operators import enrichment, ingest
from article_lake.policy import Enrichment
from article_lake.sources import sinks
from article_lake.sources.topic import TopicSource, read_stream
from article_lake.streaming.ingest import parse_stream, run_stream, stream_label

KEY = ("partition", "offset")


def enrich_batches(lexicon: DataFrame, taxonomy: DataFrame, doc_freq: DataFrame, out: str, flags: Enrichment, label: str):
    """``foreachBatch`` enricher. Keyword scores use the fixed ``doc_freq`` table, so a row's
    result is the same whichever batch it arrives in."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        valid, _ = ingest.split_valid(batch, require_uuid=False)
        enriched = enrichment.enrich(valid, lexicon, taxonomy, KEY, flags, doc_freq)
        rows = enriched.select(
            "partition", "offset", "id", "entities", "sentiment", "topics", "keywords", "readability_score"
        )
        sinks.append_batch(rows, out, f"{label}-{batch_id:08d}")

    return process


def start_enrich(
    spark: SparkSession,
    source: TopicSource,
    lexicon: DataFrame,
    taxonomy: DataFrame,
    doc_freq: DataFrame,
    out: str,
    checkpoint: str,
    flags: Enrichment = Enrichment(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich every valid message and append the results to ``out``."""
    stream = parse_stream(read_stream(spark, source))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        enrich_batches(lexicon, taxonomy, doc_freq, out, flags, stream_label(checkpoint))
    )
    return run_stream(writer, trigger)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The enriched rows, one per message."""
    return spark.read.parquet(path).drop("batch").select(
        "partition", "offset", "id", "entities", "sentiment", "topics", "keywords", F.col("readability_score")
    )
