"""Jobs over the analytical archive (``archive_articles``): tiers, ranges, audits and retention."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.functions import normalize_category_col, parse_tags_col
from article_lake.operators import ingest, lifecycle, serving
from article_lake.plans import REPORT_DATE
from article_lake.policy import Retention
from article_lake.schemas import ARCHIVE, HOT_ROW, MASTER
from article_lake.session import run_folder, use_utc
from article_lake.sources import sinks
from article_lake.sources.tables import read_table

TABLE = "archive_articles"


def archive(spark: SparkSession, tables: str) -> DataFrame:
    """The archive table as stored."""
    use_utc(spark)
    return read_table(spark, tables, TABLE)


def assign_tier(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Every archive row with its age tier at ``as_of``."""
    return lifecycle.assign_tier(archive(spark, tables), as_of)


def tier_summary(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Archive rows per age tier and normalised category."""
    rows = archive(spark, tables).select(
        lifecycle.tier(as_of).alias("tier"), normalize_category_col("category").alias("category_norm")
    )
    return rows.groupBy("tier", "category_norm").agg(F.count(F.lit(1)).alias("rows"))


def published_range(
    spark: SparkSession,
    tables: str,
    start: dt.datetime = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Archive rows published in ``[start, end)``."""
    return serving.published_range(archive(spark, tables), start, end)


def archive_partition_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Size and content of every day-and-category partition of the archive."""
    rows = archive(spark, tables)
    return rows.groupBy(F.to_date("published").alias("published_day"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("published").alias("min_published"),
        F.max("published").alias("max_published"),
    )


def duplicate_ids_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ids stored more than once, with how many of the copies are distinct whole rows."""
    rows = archive(spark, tables).where(F.col("id").isNotNull())
    whole = F.struct(*[F.col(c) for c in rows.columns])
    report = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole).alias("distinct_rows"),
        F.min("processing_timestamp").alias("first_processed"),
        F.max("processing_timestamp").alias("last_processed"),
    )
    return report.where("rows > 1")


def url_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """URLs stored under two or more distinct id strings."""
    rows = archive(spark, tables).where(F.col("url").isNotNull() & F.col("id").isNotNull())
    pairs = rows.groupBy("url", "id").agg(F.count(F.lit(1)).alias("_rows"))
    per_url = pairs.groupBy("url").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum("_rows").alias("rows"),
        F.array_sort(F.collect_list("id")).alias("id_list"),
    )
    return per_url.where("ids >= 2")


def expire_archive(
    spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 365, out: str | None = None
) -> DataFrame:
    """Archive rows inside retention, rewritten by day and category to a new location."""
    out = out or run_folder(spark, "expire_archive")
    kept = serving.retain(archive(spark, tables), as_of, days)
    sinks.archive_append(kept, out, "retained")
    return sinks.read_archive(spark, out, ARCHIVE).drop(sinks.DAY)


def compact_archive(spark: SparkSession, tables: str, rows_per_file: int = 100_000, out: str | None = None) -> DataFrame:
    """The archive rewritten into as few files per day-and-category partition as the limit allows."""
    out = out or run_folder(spark, "compact_archive")
    sinks.write_compacted(archive(spark, tables), out, rows_per_file)
    return sinks.read_archive(spark, out, ARCHIVE)


def tier_export(
    spark: SparkSession,
    tables: str,
    as_of: dt.datetime = REPORT_DATE,
    cold_format: str = "parquet",
    archive_format: str = "avro",
    out: str | None = None,
) -> DataFrame:
    """Cold rows exported in the cold format and expired rows in the archive format, read back.

    The archive itself is not changed.
    """
    out = out or run_folder(spark, "tier_export")
    tiered = lifecycle.assign_tier(archive(spark, tables), as_of, Retention())
    cold_path, expired_path = os.path.join(out, "cold"), os.path.join(out, "expired")
    cold_fmt = sinks.export_files(tiered.where("tier = 'cold'"), cold_path, cold_format)
    expired_fmt = sinks.export_files(tiered.where("tier = 'expired'"), expired_path, archive_format)
    return spark.read.format(cold_fmt).load(cold_path).unionByName(spark.read.format(expired_fmt).load(expired_path))


def hot_archive_reconcile(
    spark: SparkSession,
    tables: str,
    start: dt.datetime = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Ids published in ``[start, end)`` that only the archive or only the hot table holds."""
    from article_lake.plans.hot import current

    in_archive = serving.published_range(archive(spark, tables), start, end)
    a = in_archive.where(F.col("id").isNotNull()).select(F.lower("id").alias("id")).distinct()
    h = serving.published_range(current(spark, tables), start, end).select("id").distinct()
    both = a.withColumn("_a", F.lit(True)).join(h.withColumn("_h", F.lit(True)), "id", "full_outer")
    return both.where(F.col("_a").isNull() | F.col("_h").isNull()).select(
        "id", F.when(F.col("_h").isNull(), F.lit("hot")).otherwise(F.lit("archive")).alias("missing_from")
    )


def rebuild_hot_rows(articles: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """The newest valid hot version of every UUID id among archived ``articles``.

    Newest is the greatest processing time, nulls last; the other columns in table order break
    the remaining ties, so the choice is deterministic.
    """
    valid, _ = ingest.split_valid(articles, require_uuid=True)
    hot = lifecycle.hot_filter(valid, as_of, days)
    order = lifecycle.newest_then_greatest(articles.columns)
    newest = lifecycle.latest_by_key(hot, F.lower("id"), order)
    return newest.select(
        *[F.lower("id").alias("id") if c == "id" else parse_tags_col("tags").alias("tags") if c == "tags" else F.col(c)
          for c in HOT_ROW.fieldNames()]
    )


def rebuild_hot_from_archive(
    spark: SparkSession,
    tables: str,
    as_of: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    out: str | None = None,
) -> DataFrame:
    """A lost hot table recovered from the archive, written to a new location and read back."""
    out = out or run_folder(spark, "rebuild_hot")
    rebuild_hot_rows(archive(spark, tables), as_of).write.mode("overwrite").parquet(out)
    return spark.read.schema(HOT_ROW).parquet(out)


def consolidate_articles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One master table of all articles in the older layout, the archive and the hot table, written by
    publication day and category and read back."""
    from article_lake.plans.hot import current, legacy

    out = out or run_folder(spark, "consolidate_articles")
    none = F.lit(None).cast("string")
    older = ingest.conform_legacy(legacy(spark, tables)).withColumn("key", F.col("source"))
    stores = {
        "hot": current(spark, tables).withColumn("content", none),
        "archive": archive(spark, tables).withColumns({"tags": parse_tags_col("tags"), "content": none}),
        "legacy": older,
    }
    layout = [f for f in MASTER.fieldNames() if f != "origin"]
    listed = {name: rows.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))).select(*layout) for name, rows in stores.items()}
    sinks.archive_append(lifecycle.consolidate(listed), out, "master")
    return sinks.read_archive(spark, out, MASTER).drop(sinks.DAY)
