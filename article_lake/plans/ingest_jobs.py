"""Batch ingest of the topic into the archive: backfill, replay of offset ranges, metrics."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.operators import ingest, lifecycle, metrics
from article_lake.plans import REPORT_DATE
from article_lake.plans.messages import messages
from article_lake.schemas import INGESTED
from article_lake.session import checkpoint_root, run_folder
from article_lake.sources import catalog, sinks

BACKFILL = "backfill"


def hot_entry(as_of: dt.datetime, days: int = 7) -> Column:
    """The hot table's entry test: a UUID id, the required fields, and inside the hot window."""
    return (F.size(ingest.validation_errors(require_uuid=True)) == 0) & lifecycle.is_hot(as_of, days)


def ingested(topic: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Topic rows as archive rows stamped with the processing time ``as_of``."""
    return ingest.stamp_processing_time(ingest.parse_messages(topic), as_of)


def new_archive(spark: SparkSession) -> str:
    """Create an empty archive in a new run folder; returns its path."""
    path = os.path.join(run_folder(spark, "archive"), "archive")
    sinks.create_archive(spark, path, INGESTED)
    return path


def batch_ingest(spark: SparkSession, tables: str, archive_path: str, as_of: dt.datetime = REPORT_DATE) -> None:
    """Ingest the whole topic into the archive. A rerun replaces its own rows."""
    sinks.require_table(spark, archive_path)
    sinks.archive_append(ingested(messages(spark, tables), as_of), archive_path, BACKFILL)


def append_topic_to_catalog(spark: SparkSession, tables: str, name: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Append the whole topic to the catalog's article table ``name``; returns that table.

    The job refuses to start when the catalog has no such table."""
    catalog.require_catalog_table(spark, name)
    catalog.append_to_catalog(ingested(messages(spark, tables), as_of), name)
    return catalog.read_catalog_archive(spark, name)


def read_ingested(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive written by the ingest jobs, with ``published_day``. Every message has an offset; rows
    without one only hold an emptied directory's place."""
    return sinks.read_archive(spark, archive_path, INGESTED).where("offset IS NOT NULL")


def batch_ingest_topic(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Backfill a new archive from the earliest offsets and read it back."""
    path = new_archive(spark)
    batch_ingest(spark, tables, path, as_of)
    return read_ingested(spark, path)


def in_ranges(ranges: dict[int, tuple[int, int]]) -> Column:
    """Messages whose offset lies in ``[start, end)`` of their partition's range."""
    cond = F.lit(False)
    for partition, (start, end) in ranges.items():
        cond = cond | ((F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < end))
    return cond


def survivors(stored: DataFrame, touched: DataFrame, replayed: Column) -> DataFrame:
    """The rows of the ``touched`` directories that are not ``replayed``.

    They stay in the tasks that read them: only the list of directories is sent round, and the driver lists all
    directories of an archive in any case.
    """
    return stored.where(~replayed).join(F.broadcast(touched), "_dir", "left_semi").drop("_dir")


def replay_offsets(
    spark: SparkSession,
    tables: str,
    archive_path: str,
    ranges: dict[int, tuple[int, int]],
    as_of: dt.datetime = REPORT_DATE,
) -> DataFrame:
    """Re-ingest the offset ranges into the archive, replacing earlier copies of those messages.

    Each replayed row is written under the batch label of an earlier copy, and every directory that held
    a copy is rewritten with its other rows. Messages new to the archive get their own label. A directory
    that would be left without rows gets one row without a position, which readers skip, because an
    overwrite cannot clear a directory. Returns the archive rows in range.
    """
    sinks.require_table(spark, archive_path)
    checkpoint_root(spark)
    replay = ingested(messages(spark, tables).where(in_ranges(ranges)), as_of)
    keys, dirs = ["partition", "offset"], [sinks.BATCH, sinks.DAY, sinks.CATEGORY_DIR]
    place = F.struct(*dirs).alias("_dir")  # structs compare null-safely: a null day is a directory too
    stored = sinks.read_archive(spark, archive_path, INGESTED, keep_dirs=True).select("*", place)
    earlier = stored.where(in_ranges(ranges))
    touched = earlier.select("_dir").distinct()
    labels = earlier.groupBy(*keys).agg(F.min(sinks.BATCH).alias(sinks.BATCH))
    labelled = sinks.partitioned_layout(replay).join(labels, keys, "left").withColumn(
        sinks.BATCH, F.coalesce(F.col(sinks.BATCH), F.lit("replay"))
    )
    rows = labelled.unionByName(survivors(stored, touched, in_ranges(ranges))).checkpoint(eager=True)
    emptied = touched.join(rows.select(place).distinct(), "_dir", "left_anti").select("_dir.*").checkpoint(eager=True)
    placed = sinks.by_day(rows.unionByName(emptied, allowMissingColumns=True))
    with sinks.days_spread(spark):
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*dirs).parquet(archive_path)
    return read_ingested(spark, archive_path).where(in_ranges(ranges))


def write_storage_metrics(
    spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, out: str | None = None
) -> DataFrame:
    """Counts and timing of ingesting the topic as one batch, appended to a metrics table. A batch is named
    by ``as_of``: repeating it replaces its row."""
    out = out or run_folder(spark, "storage_metrics")
    started = time.perf_counter()
    counts = metrics.batch_counts(ingest.parse_messages(messages(spark, tables)), hot_entry(as_of)).first()
    elapsed = (time.perf_counter() - started) * 1000.0
    row = metrics.storage_metrics(counts["total"], counts["hot"], counts["total"], as_of, elapsed, spark)
    sinks.append_batch(row, out, f"topic-{as_of:%Y%m%dT%H%M%S}")
    return spark.read.parquet(out).drop("batch")
