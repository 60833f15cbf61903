"""Retention, compaction, replay and nightly reprocessing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from article_lake.operators import lifecycle
from article_lake.plans import archive, ingest_jobs, maintenance, messages
from article_lake.plans import REPORT_DATE
from article_lake.schemas import HOT_ARRIVAL, INGESTED
from article_lake.sources import sinks

UTC = dt.timezone.utc


def parquet_files(folder):
    out = {}
    for root, _, files in os.walk(folder):
        n = [f for f in files if f.endswith(".parquet")]
        if n:
            out[root] = n
    return out


def test_compaction_keeps_rows_and_minimises_files(spark, tables, scratch):
    rows_per_file = 3
    out = os.path.join(scratch, "compacted")
    result = archive.compact_archive(spark, tables, rows_per_file=rows_per_file, out=out)
    source = archive.archive(spark, tables)
    assert result.drop("published_day").exceptAll(source).count() == 0
    assert source.exceptAll(result.drop("published_day")).count() == 0
    counts = {}
    for folder, files in parquet_files(out).items():
        n = spark.read.parquet(*[os.path.join(folder, f) for f in files]).count()
        sizes = [spark.read.parquet(os.path.join(folder, f)).count() for f in files]
        assert max(sizes) <= rows_per_file
        counts[folder] = (n, len(files))
    for n, files in counts.values():
        assert files == -(-n // rows_per_file)


def test_tiers_partition_the_archive(spark, tables):
    tiered = archive.assign_tier(spark, tables)
    assert tiered.count() == archive.archive(spark, tables).count()
    assert {r[0] for r in tiered.select("tier").distinct().collect()} <= {"hot", "warm", "cold", "expired", "unknown"}


def test_tier_boundaries(spark):
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    day = dt.timedelta(days=1)
    us = dt.timedelta(microseconds=1)
    cases = [
        (as_of - 7 * day, "hot"), (as_of - 7 * day - us, "warm"), (as_of + day, "hot"), (None, "unknown"),
        (as_of - 30 * day, "warm"), (as_of - 365 * day, "cold"), (as_of - 365 * day - us, "expired"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "published timestamp")
    got = [r["tier"] for r in lifecycle.assign_tier(df, as_of).collect()]
    assert got == [c[1] for c in cases]


def test_replay_replaces_copies(spark, tables):
    path = ingest_jobs.new_archive(spark)
    ingest_jobs.batch_ingest(spark, tables, path)
    ingest_jobs.batch_ingest(spark, tables, path)  # a rerun replaces its own rows
    msgs = spark.read.parquet(os.path.join(tables, "news_messages.parquet"))
    assert ingest_jobs.read_ingested(spark, path).count() == msgs.count()
    stats = msgs.groupBy("partition").agg(F.percentile("offset", 0.5).alias("m"), F.max("offset").alias("t")).collect()
    ranges = {r["partition"]: (int(r["m"]), int(r["t"]) + 1) for r in stats}
    in_range = msgs.where(ingest_jobs.in_ranges(ranges)).count()
    assert ingest_jobs.replay_offsets(spark, tables, path, ranges).count() == in_range
    assert ingest_jobs.replay_offsets(spark, tables, path, ranges).count() == in_range
    everything = ingest_jobs.read_ingested(spark, path)
    assert everything.count() == msgs.count()
    assert everything.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_daily_reprocess_is_repeatable_and_clears_empty_days(spark, tables, scratch):
    as_of = dt.datetime(2023, 12, 15, tzinfo=UTC)
    first = maintenance.daily_reprocess(spark, tables, as_of, out=scratch).collect()
    again = maintenance.daily_reprocess(spark, tables, as_of, out=scratch).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len({r["id"] for r in first}) == len(first)
    empty = spark.createDataFrame([], spark.read.parquet(os.path.join(scratch, "published_day=2023-12-14")).schema)
    maintenance.write_day(empty, scratch, dt.date(2023, 12, 14))
    assert spark.read.parquet(os.path.join(scratch, "published_day=2023-12-14")).count() == 0


def test_expire_archive_keeps_undated_rows(spark, tables, scratch):
    kept = archive.expire_archive(spark, tables, REPORT_DATE, out=scratch)
    src = archive.archive(spark, tables)
    cutoff = dt.datetime(2023, 2, 1, tzinfo=UTC)
    expected = src.where(F.col("published").isNull() | (F.col("published") >= F.lit(cutoff)))
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0
    assert sinks.DAY not in kept.columns


def test_archive_takes_new_batches_after_compaction(spark, scratch):
    # Made-up articles: null, empty and over-long categories keep apart and come back as they were.
    rows = [(0, i, None, f"a{i}", c) for i, c in enumerate([None, "", " News ", "x" * 300, "a/b=c"])]
    columns = "partition int, offset bigint, key string, id string, category string"
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in INGESTED.fields if f.name not in columns]
    articles = spark.createDataFrame(rows, columns).select("*", *missing).select(*INGESTED.fieldNames())
    path = os.path.join(scratch, "compacted")
    sinks.write_compacted(articles, path, 10)
    sinks.archive_append(articles.withColumn("partition", F.lit(1)), path, "live-1")
    sinks.archive_append(articles.withColumn("partition", F.lit(1)), path, "live-1")
    got = ingest_jobs.read_ingested(spark, path).select("partition", "offset", "category").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(p, r[1], r[4]) for p in (0, 1) for r in rows], key=str)


def test_replay_replaces_copies_under_every_label(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    path = ingest_jobs.new_archive(spark)
    ingest_jobs.batch_ingest(spark, tables, path)
    topic = messages.messages(spark, tables)
    sinks.archive_append(ingest_jobs.ingested(topic, REPORT_DATE), path, "live-1")
    ranges = {p: (0, 10**9) for p in range(2)}
    expected = topic.where(ingest_jobs.in_ranges(ranges)).count()
    assert ingest_jobs.replay_offsets(spark, tables, path, ranges).count() == expected
    others = ingest_jobs.read_ingested(spark, path).where(~ingest_jobs.in_ranges(ranges))
    assert others.count() == 2 * topic.where(~ingest_jobs.in_ranges(ranges)).count()


def test_inserted_articles_join_the_hot_table(spark, scratch):
    path = os.path.join(scratch, "hot")
    assert sinks.hot_scan(spark, path).count() == 0
    # Made-up rows: one that arrived as a message, and two equal ones to insert.
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in HOT_ARRIVAL.fields])
    sinks.hot_upsert(row.withColumns({"id": F.lit("m"), "title": F.lit("message")}), path, "live-1")
    old = row.withColumn("title", F.lit("old")).drop("timestamp", "partition", "offset")
    for _ in range(2):  # a retry adds nothing
        sinks.insert_articles(old.unionAll(old), path, "import-1")
    got = sinks.hot_scan(spark, path)
    assert sorted(r["title"] for r in got.collect()) == ["message", "old", "old"]
    assert got.select("id").distinct().count() == 3
