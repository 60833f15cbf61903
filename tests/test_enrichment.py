"""Enrichment switches and edge rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from article_lake.operators import enrichment, ingest
from article_lake.plans import REPORT_DATE, enrich, ingest_jobs
from article_lake.policy import Enrichment
from article_lake.schemas import INGESTED
from article_lake.sources import sinks
from article_lake.streaming.ingest import IngestPolicy, IngestSinks, route_batches


def test_switched_off_enrichers_keep_the_schema(spark, tables):
    on = enrich.enrich_articles(spark, tables)
    off = enrich.enrich_articles(spark, tables, Enrichment(enabled=False))
    some = enrich.enrich_articles(spark, tables, Enrichment(keywords=False, topics=False))
    assert on.schema == off.schema == some.schema
    assert on.count() == off.count() == some.count()
    row = off.agg(F.max(F.size("entities")), F.max(F.size("keywords")), F.count("sentiment"), F.count("readability_score")).first()
    assert tuple(row) == (0, 0, 0, 0)
    assert some.where(F.size("keywords") > 0).count() == 0 and some.where(F.col("sentiment").isNotNull()).count() > 0


def test_rows_without_text(spark, tables):
    # Made-up rows: no text at all, no letters, one sentence.
    df = spark.createDataFrame(
        [(1, None, None), (2, "123 456", "... !!!"), (3, "A title", "Anna Maria went home. It rained!")],
        "write_seq bigint, title string, description string",
    )
    lex = spark.createDataFrame([(" Home ", 2), ("rained", -1)], "term string, weight int")
    tax = spark.createDataFrame([("weather", "rained"), ("weather", " rained")], "topic string, term string")
    out = {r["write_seq"]: r for r in enrichment.enrich(df, lex, tax, ("write_seq",)).collect()}
    assert out[1]["sentiment"] is None and out[1]["readability_score"] is None and out[1]["entities"] == []
    assert out[2]["sentiment"] is None and out[2]["readability_score"] is None
    assert out[3]["sentiment"] == "positive" and out[3]["topics"] == ["weather"]
    assert out[3]["entities"] == ["Anna Maria"]


def test_validation_diverts_rejected_rows(spark, tables, scratch):
    archive = os.path.join(scratch, "archive")
    sinks.create_archive(spark, archive, INGESTED)
    targets = IngestSinks(archive=archive, quarantine=os.path.join(scratch, "quarantine"))
    process = route_batches(targets, IngestPolicy(as_of=REPORT_DATE, validate=True, require_uuid=True), "test")
    batch = ingest.parse_messages(spark.read.parquet(os.path.join(tables, "news_messages.parquet")),
                                  keep=("partition", "offset", "timestamp"))
    process(batch, 0)
    kept = ingest_jobs.read_ingested(spark, archive)
    rejected = spark.read.parquet(targets.quarantine)
    assert kept.count() + rejected.count() == batch.count()
    assert rejected.where(F.size("errors") == 0).count() == 0
    valid, _ = ingest.split_valid(batch, require_uuid=True)
    assert kept.count() == valid.count()


def test_tables_of_any_size_score_alike(spark, tables, monkeypatch):
    small = enrich.score_sentiment(spark, tables).collect(), enrich.assign_topics(spark, tables).collect()
    monkeypatch.setattr(enrichment, "MAX_INLINE_TERMS", 0)
    large = enrich.score_sentiment(spark, tables).collect(), enrich.assign_topics(spark, tables).collect()
    assert [sorted(rows) for rows in small] == [sorted(rows) for rows in large]
