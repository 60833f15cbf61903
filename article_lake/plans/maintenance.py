"""Nightly work on the archive: taking in new messages, compaction and reprocessing of publication days."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.functions import normalize_category_col, parse_tags_col
from article_lake.operators import enrichment, ingest, lifecycle, serving, takedown
from article_lake.plans.archive import archive
from article_lake.plans.hot import hot_log, legacy
from article_lake.plans.messages import messages
from article_lake.policy import UTC, Enrichment, utc
from article_lake.schemas import INGESTED
from article_lake.session import run_folder
from article_lake.sources import sinks
from article_lake.sources.live_archive import LiveArchive
from article_lake.sources.tables import read_table

#: Output columns of a reprocessed day.
DAILY_COLUMNS = (
    "id", "key", "title", "description", "author", "url", "published", "category", "language", "tags",
    "processing_timestamp", "entities", "sentiment", "topics", "keywords", "readability_score",
)


def clean_day(articles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Valid rows of ``[as_of - 1 day, as_of)``, one per id, tags listed and category normalised.

    Newest is the greatest processing time, nulls last; the other columns in table order break
    the remaining ties.
    """
    end = utc(as_of)
    day = serving.published_range(articles, end - dt.timedelta(days=1), end)
    valid, _ = ingest.split_valid(day, require_uuid=False)
    newest = lifecycle.latest_by_key(valid, "id", lifecycle.newest_then_greatest(articles.columns))
    return newest.withColumn("tags", parse_tags_col("tags")).withColumn("category", normalize_category_col("category"))


def reprocess_day(
    articles: DataFrame,
    as_of: dt.datetime,
    lexicon: DataFrame,
    taxonomy: DataFrame,
    doc_freq: DataFrame,
    flags: Enrichment = Enrichment(),
) -> DataFrame:
    """The default nightly job: validate, deduplicate, normalise and enrich one day."""
    cleaned = clean_day(articles, as_of)
    return enrichment.enrich(cleaned, lexicon, taxonomy, ("id",), flags, doc_freq).select(*DAILY_COLUMNS)


def write_day(rows: DataFrame, out: str, day: dt.date) -> str:
    """Replace the output partition of ``day`` with ``rows``; no rows leaves it empty.

    Only that day's folder is overwritten, so a rerun gives the same output and other days
    are untouched.
    """
    path = os.path.join(out, f"published_day={day.isoformat()}")
    rows.write.mode("overwrite").parquet(path)
    return path


def daily_reprocess(
    spark: SparkSession, tables: str, as_of: dt.datetime = dt.datetime(2023, 12, 15, tzinfo=dt.timezone.utc),
    out: str | None = None,
) -> DataFrame:
    """Reprocess the publication day before ``as_of`` and return that day's output partition."""
    out = out or run_folder(spark, "daily_reprocess")
    rows = reprocess_day(
        archive(spark, tables),
        as_of,
        read_table(spark, tables, "sentiment_lexicon"),
        read_table(spark, tables, "topic_taxonomy"),
        read_table(spark, tables, "keyword_doc_freq"),
    )
    day = (utc(as_of) - dt.timedelta(days=1)).date()
    path = write_day(rows, out, day)
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def take_in(archive_: LiveArchive, topic: DataFrame, before: dt.datetime, batch: str) -> None:
    """Add the messages that arrived before ``before`` and are not in the archive yet, stamped with their
    arrival. Repeated messages have positions of their own and stay."""
    arrived = topic.where(F.col("timestamp") < F.lit(utc(before)).cast("timestamp"))
    new = arrived.join(archive_.read().select("partition", "offset"), ["partition", "offset"], "left_anti")
    rows = ingest.parse_messages(new, keep=("partition", "offset", "timestamp"))
    archive_.append(ingest.stamp_processing_time(rows, F.col("timestamp")), batch)


def run_night(spark: SparkSession, tables: str, archive_: LiveArchive, out: str, as_of: dt.datetime) -> None:
    """One night's upkeep: take in new messages, compact the archive, and rewrite the output of the day before.

    Every step leaves its result as it is when repeated, so a night that failed is simply run again."""
    take_in(archive_, messages(spark, tables), as_of, f"night-{utc(as_of):%Y%m%dT%H%M%S}")
    archive_.compact()
    resources = (read_table(spark, tables, t) for t in ("sentiment_lexicon", "topic_taxonomy", "keyword_doc_freq"))
    write_day(reprocess_day(archive_.read(), as_of, *resources), out, (utc(as_of) - dt.timedelta(days=1)).date())


def nightly_maintenance(
    spark: SparkSession,
    tables: str,
    nights: Sequence[dt.datetime] = (dt.datetime(2024, 1, 16, tzinfo=UTC), dt.datetime(2024, 1, 17, tzinfo=UTC)),
    folder: str | None = None,
) -> DataFrame:
    """Run ``nights`` on an archive that starts empty; returns the reprocessed days."""
    folder = folder or run_folder(spark, "nightly_maintenance")
    archive_ = LiveArchive(spark, f"{folder}/archive", INGESTED)
    for as_of in nights:
        run_night(spark, tables, archive_, f"{folder}/days", as_of)
    return spark.read.parquet(f"{folder}/days").select(F.col("published_day").cast("date"), *DAILY_COLUMNS)


def takedown_articles(spark: SparkSession, tables: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Remove the articles in ``ids`` from all stores, with their versions and word-for-word copies.

    What is left of each store is written below ``out``, the archive by day and category as before. Returns how
    many rows each article lost in each ``store``, and whether it was ``requested`` itself.
    """
    out = out or run_folder(spark, "takedown")
    own = F.col("description")
    stores = {
        "hot": (hot_log(spark, tables), own),
        "archive": (archive(spark, tables), own),
        "legacy": (legacy(spark, tables), F.coalesce("summary", "content")),
    }
    removed = []
    for store, rows in takedown.mark_takedown(stores, ids).items():
        left = rows.where(~F.col(takedown.REMOVED)).select(*stores[store][0].columns)
        if store == "archive":
            sinks.archive_append(left, f"{out}/{store}", batch="takedown")
        else:
            left.write.parquet(f"{out}/{store}")
        removed.append(rows.where(takedown.REMOVED).select(F.lit(store).alias("store"), takedown.ARTICLE, takedown.REQUESTED))
    lost = reduce(DataFrame.unionAll, removed).groupBy("store", F.col(takedown.ARTICLE).alias("id"))
    return lost.agg(F.count(F.lit(1)).alias("removed"), F.max(takedown.REQUESTED).alias("requested"))
