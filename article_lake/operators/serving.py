"""Lookups and views for serving: time ranges, ids, recency and words."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_lake.functions import article_tokens, normalize_category_col
from article_lake.operators.lifecycle import cutoff
from article_lake.operators.ordering import dense_index
from article_lake.policy import utc


def published_range(articles: DataFrame, start: dt.datetime, end: dt.datetime, day: str = "published_day") -> DataFrame:
    """Rows with ``start <= published < end``. Null never matches.

    Where the rows carry the partition column ``day``, the same range is repeated on it, so
    that Spark skips whole day directories.
    """
    start, end = utc(start), utc(end)
    rows = articles.where(
        (F.col("published") >= F.lit(start).cast("timestamp")) & (F.col("published") < F.lit(end).cast("timestamp"))
    )
    if day in articles.columns:
        rows = rows.where(F.col(day).between(F.lit(start.date()), F.lit(end.date())))
    return rows


def retain(articles: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows published at most ``days`` before ``as_of``, and rows without a publication time."""
    return articles.where(F.col("published").isNull() | (F.col("published") >= cutoff(as_of, days)))


def get_articles(articles: DataFrame, ids: Iterable[str] | DataFrame, category: str | None = None) -> DataFrame:
    """Rows whose ``id`` equals one of ``ids`` exactly, optionally only in normalised ``category``.

    ``ids`` may be a list or a DataFrame with an ``id`` column; a DataFrame is matched with a
    left-semi join, so a large id list never passes through the driver. Repeats in ``ids``
    give one row.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select("id").where(F.col("id").isNotNull())
        rows = articles.join(wanted, "id", "left_semi").select(*articles.columns)
    else:
        rows = articles.where(F.col("id").isin(list(dict.fromkeys(ids))))
    if category is not None:
        rows = rows.where(normalize_category_col("category") == F.lit(category))
    return rows


def recent_view(articles: DataFrame) -> DataFrame:
    """Articles with an id and a publication time, with ``position`` 1 for the newest.

    Ties in ``published`` go by ``id`` ascending. The numbering is a skew-safe dense index, not
    a window over one partition.
    """
    rows = articles.where(F.col("id").isNotNull() & F.col("published").isNotNull())
    ranked = dense_index(rows, [F.desc("published"), F.asc("id")], name="position")
    return ranked.select("id", "published", "title", "category", (F.col("position") + 1).alias("position"))


def recent_articles(articles: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest articles, numbered from 1; planned as a top-k, not a full sort."""
    rows = articles.where(F.col("id").isNotNull() & F.col("published").isNotNull())
    top = rows.orderBy(F.desc("published"), F.asc("id")).limit(limit)
    w = Window.orderBy(F.desc("published"), F.asc("id"))
    return top.select("id", "published", "title", F.row_number().over(w).cast("bigint").alias("position"))


def category_feed(articles: DataFrame, per_category: int = 10) -> DataFrame:
    """The newest ``per_category`` articles of each normalised category."""
    rows = articles.where(F.col("published").isNotNull()).withColumn(
        "category_norm", normalize_category_col("category")
    )
    w = Window.partitionBy("category_norm").orderBy(F.desc("published"), F.asc("id"))
    ranked = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= per_category)
    return ranked.select("category_norm", "position", "id", "published", "title")


def articles_by_keyword(articles: DataFrame, term: str) -> DataFrame:
    """Articles whose tokens include ``term``, with the number of occurrences as ``hits``."""
    word = term.lower()
    hits = F.size(F.filter(article_tokens(), lambda t: t == F.lit(word)))
    return articles.select("id", hits.cast("bigint").alias("hits")).where(F.col("hits") > 0)
