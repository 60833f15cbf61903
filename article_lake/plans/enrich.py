"""Enrichment of hot-store articles, and daily trend reports over the current hot table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.functions import normalize_category_col
from article_lake.operators import enrichment
from article_lake.plans import REPORT_DATE
from article_lake.plans.hot import current, hot_log
from article_lake.plans.messages import top_n
from article_lake.policy import Enrichment
from article_lake.sources.tables import read_table

KEY = ("write_seq",)


def lexicon(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sentiment_lexicon")


def taxonomy(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "topic_taxonomy")


def score_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Sentiment label and lexicon score of every write in the hot log."""
    scored = enrichment.score_sentiment(hot_log(spark, tables), lexicon(spark, tables), KEY)
    return scored.select("write_seq", "sentiment", "score")


def assign_topics(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The main taxonomy topics of every write in the hot log."""
    return enrichment.assign_topics(hot_log(spark, tables), taxonomy(spark, tables), KEY, k).select("write_seq", "topics")


def extract_keywords(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The most distinctive terms of every write in the hot log, by TF-IDF over the log."""
    return enrichment.extract_keywords(hot_log(spark, tables), KEY, k).select("write_seq", "keywords")


def score_readability(spark: SparkSession, tables: str) -> DataFrame:
    """Flesch reading ease of every write's description."""
    return enrichment.score_readability(hot_log(spark, tables)).select("write_seq", "readability_score")


def extract_entities(spark: SparkSession, tables: str) -> DataFrame:
    """The names mentioned in every write's description."""
    return enrichment.extract_entities(hot_log(spark, tables)).select("write_seq", "entities")


def enrich_articles(spark: SparkSession, tables: str, flags: Enrichment = Enrichment()) -> DataFrame:
    """Every write of the hot log with the enrichers that ``flags`` switch on."""
    return enrichment.enrich(hot_log(spark, tables), lexicon(spark, tables), taxonomy(spark, tables), KEY, flags)


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("published"))


def sentiment_by_category_day(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles per publication day, normalised category and sentiment."""
    scored = enrichment.score_sentiment(current(spark, tables), lexicon(spark, tables), KEY)
    rows = _by_day(scored).withColumn("category_norm", normalize_category_col("category"))
    return rows.groupBy("day", "category_norm", "sentiment").agg(F.count(F.lit(1)).alias("articles"))


def topic_trends_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Current articles carrying each topic, per publication day."""
    tagged = enrichment.assign_topics(current(spark, tables), taxonomy(spark, tables), KEY)
    rows = _by_day(tagged).select("day", F.explode("topics").alias("topic"))
    return rows.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("articles"))


def keyword_trends_daily(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` keywords carried by most current articles on each publication day."""
    tagged = enrichment.extract_keywords(current(spark, tables), KEY)
    rows = _by_day(tagged).select("day", F.explode("keywords").alias("keyword"))
    counts = rows.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("articles"))
    return top_n(counts, ["day"], [F.desc("articles"), F.asc("keyword")], n).select("day", "keyword", "articles", "rank")


def entity_mentions_daily(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` names found in most current articles on each publication day."""
    rows = _by_day(enrichment.extract_entities(current(spark, tables)))
    counts = rows.select("day", F.explode("entities").alias("entity")).groupBy("day", "entity").agg(
        F.count(F.lit(1)).alias("articles")
    )
    return top_n(counts, ["day"], [F.desc("articles"), F.asc("entity")], n).select("day", "entity", "articles", "rank")


def entity_cooccurrence(spark: SparkSession, tables: str, min_articles: int = 2) -> DataFrame:
    """Pairs of names that appear together in at least ``min_articles`` current articles.

    A name found in fewer than ``min_articles`` articles cannot be part of such a pair, so
    those names are dropped before pairs are formed (exact pruning, as in frequent-itemset
    mining). Pairs then come from a self-join of the remaining names on the article.
    """
    rows = enrichment.extract_entities(current(spark, tables))
    mentions = rows.select("write_seq", F.explode("entities").alias("entity"))
    frequent = mentions.groupBy("entity").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_articles)
    kept = mentions.join(frequent.select("entity"), "entity", "left_semi")
    a = kept.select("write_seq", F.col("entity").alias("entity_a"))
    b = kept.select("write_seq", F.col("entity").alias("entity_b"))
    pairs = a.join(b, "write_seq").where(F.col("entity_a") < F.col("entity_b"))
    counts = pairs.groupBy("entity_a", "entity_b").agg(F.count(F.lit(1)).alias("articles"))
    return counts.where(F.col("articles") >= min_articles)


def emerging_terms(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 7, n: int = 20) -> DataFrame:
    """The terms that current articles of the last ``days`` use unusually often, compared with earlier ones."""
    return enrichment.emerging_terms(current(spark, tables), as_of - dt.timedelta(days=days), as_of, n)
