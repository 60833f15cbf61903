"""Streaming jobs: a stream split into any batches equals the batch job; restarts and replays
add nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from article_lake.operators import ingest
from article_lake.plans import REPORT_DATE
from article_lake.plans import ingest_jobs, streams
from article_lake.schemas import INGESTED, MESSAGE
from article_lake.sources import sinks
from article_lake.sources.topic import TopicSource
from article_lake.streaming import aggregates
from article_lake.streaming.ingest import (
    IngestPolicy,
    IngestSinks,
    await_stream,
    read_hot_table,
    route_batches,
    start_ingest,
)

PAYLOAD = ["partition", "offset", "key", "id", "title", "description", "author", "url", "published", "category",
           "language", "tags", "published_day"]


def split_topic(spark, tables, folder, parts=3):
    """The topic written as ``parts`` files split by offset, for several micro-batches."""
    msgs = spark.read.parquet(os.path.join(tables, "news_messages.parquet"))
    bounds = msgs.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1, *bounds, float("inf")]
    for i in range(parts):
        part = msgs.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def stage(folder, src, name):
    """Make one prepared part visible to the file stream."""
    import shutil

    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    shutil.copy(os.path.join(src, files[0]), os.path.join(folder, f"{name}.parquet"))


def test_stream_equals_batch_with_restarts(spark, tables, scratch):
    parts = split_topic(spark, tables, os.path.join(scratch, "parts"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    archive, ckpt = os.path.join(scratch, "archive"), os.path.join(scratch, "ckpt")
    sinks.create_archive(spark, archive, INGESTED)
    targets = IngestSinks(archive=archive, snapshot=os.path.join(scratch, "snap"), hot=os.path.join(scratch, "hot"),
                          metrics=os.path.join(scratch, "metrics"))
    source = TopicSource(path=incoming, max_per_trigger=1)
    policy = IngestPolicy(as_of=REPORT_DATE)
    for i, part in enumerate(parts):
        stage(incoming, part, f"p{i}")
        await_stream(start_ingest(spark, source, targets, ckpt, policy))  # a restart per part
    await_stream(start_ingest(spark, source, targets, ckpt, policy))  # nothing new: no rows added
    streamed = ingest_jobs.read_ingested(spark, archive).select(*PAYLOAD)
    batch = ingest_jobs.batch_ingest_topic(spark, tables).select(*PAYLOAD)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    metrics = spark.read.parquet(targets.metrics)
    assert metrics.count() == len(parts)
    assert metrics.agg(F.sum("total_articles")).first()[0] == batch.count()
    # The snapshot holds exactly the last batch.
    last = spark.read.parquet(os.path.join(incoming, f"p{len(parts) - 1}.parquet"))
    assert spark.read.parquet(targets.snapshot).count() == last.count()


def test_redelivered_batch_leaves_rows_once(spark, tables, scratch):
    archive = os.path.join(scratch, "archive")
    sinks.create_archive(spark, archive, INGESTED)
    targets = IngestSinks(archive=archive, hot=os.path.join(scratch, "hot"), snapshot=os.path.join(scratch, "snap"))
    process = route_batches(targets, IngestPolicy(as_of=REPORT_DATE), "test")
    batch = ingest.parse_messages(spark.read.parquet(os.path.join(tables, "news_messages.parquet")),
                                  keep=("partition", "offset", "timestamp"))
    process(batch, 0)
    process(batch, 0)  # the same batch delivered again
    process(batch.limit(0), 1)  # an empty batch writes nothing
    rows = ingest_jobs.read_ingested(spark, archive)
    assert rows.count() == batch.count()
    assert rows.groupBy("partition", "offset").count().where("count > 1").count() == 0
    hot = read_hot_table(spark, targets.hot)
    assert hot.groupBy("id").count().where("count > 1").count() == 0


def test_missing_archive_refuses_to_start(spark, tables, scratch):
    import pytest

    with pytest.raises(sinks.MissingTable):
        start_ingest(spark, TopicSource(path=tables), IngestSinks(archive=os.path.join(scratch, "none")),
                     os.path.join(scratch, "ckpt"))


def test_counts_do_not_depend_on_batching(spark, tables, scratch):
    parts = split_topic(spark, tables, os.path.join(scratch, "parts"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    source = TopicSource(path=incoming, max_per_trigger=1)
    for i, part in enumerate(parts):
        stage(incoming, part, f"p{i}")
        await_stream(aggregates.start_category_counts(spark, source, out, ckpt, REPORT_DATE))
    split = {r["category_norm"]: (r["messages"], r["hot"]) for r in spark.read.parquet(out).collect()}
    whole = {r["category_norm"]: (r["messages"], r["hot"]) for r in streams.stream_category_counts(spark, tables).collect()}
    assert split == whole
    assert sum(v[0] for v in whole.values()) == spark.read.parquet(os.path.join(tables, "news_messages.parquet")).count()


def test_hourly_counts_and_dedup_across_batches(spark, tables, scratch):
    parts = split_topic(spark, tables, os.path.join(scratch, "parts"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    source = TopicSource(path=incoming, max_per_trigger=1)
    hourly, dedup = os.path.join(scratch, "hourly"), os.path.join(scratch, "dedup")
    for i, part in enumerate(parts):
        stage(incoming, part, f"p{i}")
        await_stream(aggregates.start_hourly_counts(spark, source, hourly, os.path.join(scratch, "c1")))
        await_stream(aggregates.start_dedup(spark, source, dedup, os.path.join(scratch, "c2")))
    split = aggregates.read_latest(spark, hourly, ["window_start", "category_norm"])
    whole = streams.stream_hourly_category_counts(spark, tables)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    # A new checkpoint over the same output starts counting again, and its rows win.
    await_stream(aggregates.start_hourly_counts(spark, source, hourly, os.path.join(scratch, "c3")))
    again = aggregates.read_latest(spark, hourly, ["window_start", "category_norm"])
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    d_split = aggregates.read_first_messages(spark, dedup)
    d_whole = streams.stream_dedup_articles(spark, tables)
    assert d_split.count() == d_whole.count() == d_whole.select("id").distinct().count()
    assert d_split.exceptAll(d_whole).count() == 0


def test_an_id_is_passed_on_once(spark, scratch):
    # Made-up messages: one id in three batches, each read after a restart; another id's first message is late.
    incoming, out = os.path.join(scratch, "incoming"), os.path.join(scratch, "out")
    os.makedirs(incoming)
    batches = [[("a", 1), ("b", 9)], [("a", 2)], [(" A ", 3), ("b", 4)]]
    for i, batch in enumerate(batches):
        rows = [(None, b'{"id":"%s"}' % x.encode(), "t", 0, at, dt.datetime(2024, 1, 1, 0, at), 0) for x, at in batch]
        part = os.path.join(scratch, f"part{i}")
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(part)
        stage(incoming, part, f"p{i}")
        await_stream(aggregates.start_dedup(spark, TopicSource(path=incoming), out, os.path.join(scratch, "ckpt")))
    written = sorted((r["id"], r["first"]["offset"]) for r in spark.read.parquet(out).collect())
    assert written == [("a", 1), ("b", 4), ("b", 9)]
    assert {(r["id"], r["offset"]) for r in aggregates.read_first_messages(spark, out).collect()} == {("a", 1), ("b", 4)}
