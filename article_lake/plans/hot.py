"""Jobs over the hot store's write log (``hot_articles``) and the older layout."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_lake.functions import encode_article_json
from article_lake.operators import ingest, lifecycle, serving
from article_lake.plans import REPORT_DATE
from article_lake.schemas import HOT_ARRIVAL, HOT_LOG
from article_lake.session import run_folder, use_utc
from article_lake.sources import sinks
from article_lake.sources.tables import read_table

LOG = "hot_articles"
LEGACY = "legacy_articles"


def hot_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every write to the hot table, one row per write."""
    use_utc(spark)
    return read_table(spark, tables, LOG)


def current(spark: SparkSession, tables: str) -> DataFrame:
    """The hot table as it stands."""
    return lifecycle.current_hot(hot_log(spark, tables))


def hot_table_current(spark: SparkSession, tables: str) -> DataFrame:
    """The newest write of every id in the hot store's write log."""
    return current(spark, tables)


def keep_versions(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """The ``n`` newest writes of every id, numbered from the newest."""
    return lifecycle.hot_versions(hot_log(spark, tables), n)


def recent_view(spark: SparkSession, tables: str) -> DataFrame:
    """All current articles with an id and publication time, numbered newest first."""
    return serving.recent_view(current(spark, tables))


def recent_articles(spark: SparkSession, tables: str, limit: int = 10) -> DataFrame:
    """The ``limit`` newest current articles."""
    return serving.recent_articles(current(spark, tables), limit)


def category_feed(spark: SparkSession, tables: str, per_category: int = 10) -> DataFrame:
    """The newest current articles of each normalised category."""
    return serving.category_feed(current(spark, tables), per_category)


def get_articles_by_id(
    spark: SparkSession, tables: str, ids: Iterable[str] | DataFrame, category: str | None = None
) -> DataFrame:
    """Current articles by id, optionally within one normalised category."""
    return serving.get_articles(current(spark, tables), ids, category)


def articles_by_keyword(spark: SparkSession, tables: str, term: str) -> DataFrame:
    """Current articles that mention ``term``, with how often."""
    return serving.articles_by_keyword(current(spark, tables), term)


def expire_hot(
    spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 7, out: str | None = None
) -> DataFrame:
    """The hot table after retention, written to a new location and read back.

    Each id is first reduced to its newest write, so an older version of a removed id cannot
    come back.
    """
    out = out or run_folder(spark, "expire_hot")
    serving.retain(current(spark, tables), as_of, days).write.mode("overwrite").parquet(out)
    return spark.read.schema(HOT_LOG).parquet(out)


def revision_history_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per id written twice or more: versions, time span, distinct titles, moved publication."""
    stats = hot_log(spark, tables).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("processing_timestamp").alias("first_processed"),
        F.max("processing_timestamp").alias("last_processed"),
        F.count_distinct("title").alias("titles"),
        (F.count_distinct("published") > 1).alias("published_moved"),
    )
    return stats.where("versions >= 2")


def article_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every hot article with its validity period."""
    return lifecycle.article_history(hot_log(spark, tables))


def hot_change_feed(
    spark: SparkSession,
    tables: str,
    start: dt.datetime = dt.datetime(2024, 1, 28, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 1, 29, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """What changed in the hot table from ``start`` to ``end``, for indexes and caches that follow it."""
    log = hot_log(spark, tables)
    content = [c for c in log.columns if c not in ("id", "write_seq", "processing_timestamp")]
    return lifecycle.changes(lifecycle.hot_at(log, start), lifecycle.hot_at(log, end), content)


def encode_json(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles serialised back to the wire's JSON value."""
    return current(spark, tables).select("id", "key", encode_article_json().alias("value"))


def legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Articles in the older layout."""
    use_utc(spark)
    return read_table(spark, tables, LEGACY)


def migrate_legacy_articles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Older-layout articles converted, written to a new table and read back."""
    out = out or run_folder(spark, "migrate_legacy")
    ingest.conform_legacy(legacy(spark, tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def insert_articles_new_ids(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Converted older-layout articles inserted into a hot table under new random UUIDs.

    The rows are written once and read back, so every later use sees the same ids. The older layout's own
    columns stay with them.
    """
    out = out or run_folder(spark, "insert_new_ids")
    articles = ingest.conform_legacy(legacy(spark, tables))
    sinks.insert_articles(articles, out, LEGACY)
    extra = [f for f in articles.schema.fields if f.name not in HOT_ARRIVAL.fieldNames()]
    return sinks.hot_scan(spark, out, schema=T.StructType(HOT_ARRIVAL.fields + extra)).select(*articles.columns)
