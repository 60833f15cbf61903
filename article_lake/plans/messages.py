"""Reports and checks over the message topic (``news_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from article_lake.functions import normalize_category_col, parse_tags_col, trim_ws
from article_lake.operators import ingest, lifecycle
from article_lake.plans import REPORT_DATE
from article_lake.schemas import PAYLOAD_FIELDS
from article_lake.session import run_folder, use_utc
from article_lake.sources.tables import read_table

TOPIC = "news_messages"


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """The raw topic table."""
    use_utc(spark)
    return read_table(spark, tables, TOPIC)


def parsed(spark: SparkSession, tables: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The topic parsed into articles, with the message columns in ``keep``."""
    return ingest.parse_messages(messages(spark, tables), keep)


def lag_seconds(arrival: str = "timestamp", published: str = "published") -> Column:
    """Arrival minus publication, in seconds; null without a publication time."""
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(published))) / 1_000_000.0


def top_n(rows: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1. Spark trims each group before the
    shuffle, so a large group never reaches one task whole."""
    w = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def parse_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message as the ten-field article, with its partition, offset and key."""
    return parsed(spark, tables)


def category_hot_counts(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 7) -> DataFrame:
    """Messages per parsed category, and how many of them are hot, in one pass."""
    return parsed(spark, tables).groupBy("category").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lifecycle.is_hot(as_of, days)).alias("hot"),
    )


def hot_filter(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 7) -> DataFrame:
    """The messages published within the hot window."""
    return lifecycle.hot_filter(parsed(spark, tables), as_of, days)


def validate_articles(spark: SparkSession, tables: str, require_uuid: bool = True) -> DataFrame:
    """Every message with its failing checks and whether it is valid."""
    checked = ingest.validate_articles(parsed(spark, tables), require_uuid)
    return checked.select("partition", "offset", "id", "valid", "errors")


def quarantine_corrupt_messages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Messages that cannot be archived cleanly, written to their own folder and read back."""
    out = out or run_folder(spark, "quarantine")
    decoded = ingest.decode_kv(messages(spark, tables))
    ingest.quarantine_reasons(decoded).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "key", "reason", "value")


def fill_processing_time(
    spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, overwrite: bool = False
) -> DataFrame:
    """The ingestion stamp of every message: ``as_of`` where the producer sent none."""
    stamped = ingest.stamp_processing_time(parsed(spark, tables), as_of, overwrite)
    return stamped.select("partition", "offset", "processing_timestamp")


def parse_tags(spark: SparkSession, tables: str) -> DataFrame:
    """The clean tag list of every message."""
    return parsed(spark, tables).select("partition", "offset", parse_tags_col("tags").alias("tag_list"))


def normalize_category(spark: SparkSession, tables: str) -> DataFrame:
    """The parsed and the normalised category of every message."""
    return parsed(spark, tables).select(
        "partition", "offset", "category", normalize_category_col("category").alias("category_norm")
    )


def category_spelling_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw category spelling, where normalisation maps it, and how often it is sent."""
    return (
        parsed(spark, tables)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("category", normalize_category_col("category").alias("category_norm"), "messages")
    )


def payload_field_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """How often each payload field is filled, from one pass over the topic."""
    counts = parsed(spark, tables).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count(f).alias(f) for f in PAYLOAD_FIELDS]
    )
    long = counts.unpivot(["messages"], list(PAYLOAD_FIELDS), "field", "non_null")
    return long.select(
        "field",
        F.col("non_null").cast("bigint").alias("non_null"),
        "messages",
        (F.col("non_null") / F.col("messages")).cast("double").alias("share"),
    )


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per language label, exactly as sent, and UTC arrival day."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp"))
    return rows.groupBy(F.to_date("timestamp").alias("day"), "language").agg(
        F.count(F.lit(1)).alias("messages")
    )


def rejection_summary(spark: SparkSession, tables: str, require_uuid: bool = True) -> DataFrame:
    """Rejected messages per failing check, plus ``any`` for messages with at least one error."""
    checked = ingest.validate_articles(parsed(spark, tables), require_uuid)
    failing = checked.where(F.size("errors") > 0).select(
        F.explode(F.concat("errors", F.array(F.lit("any")))).alias("field")
    )
    return failing.groupBy("field").agg(F.count(F.lit(1)).alias("rejected"))


def offset_gap_check(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition, the offsets between the least and greatest that were never seen."""
    stats = messages(spark, tables).groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")
    return stats.select("partition", "messages", "min_offset", "max_offset", missing.alias("missing"))


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages sent more than once with identical key and value bytes.

    Two phases keep the shuffle small: a 64-bit hash of key and value finds candidate groups,
    then only the candidates are grouped on the exact bytes, so a hash collision cannot merge
    different messages.
    """
    rows = messages(spark, tables).where(F.col("value").isNotNull() & (F.length("value") > 0))
    rows = rows.withColumn("_h", F.xxhash64("key", "value"))
    candidates = rows.groupBy("_h").count().where("count >= 2").select("_h")
    repeated = rows.join(candidates, "_h", "left_semi")
    groups = repeated.groupBy("key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where("copies >= 2").select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        "first_timestamp",
        "last_timestamp",
    )


def ingest_lag_by_source(spark: SparkSession, tables: str, late_seconds: int = 86_400) -> DataFrame:
    """Per source, publication-to-arrival lag: its mean, and how many are late or in the future."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp")).withColumn("_lag", lag_seconds())
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("published").alias("with_published"),
        F.count_if(F.col("_lag") < 0).alias("future_count"),
        F.count_if(F.col("_lag") > late_seconds).alias("late_count"),
        F.avg(F.when(F.col("_lag") >= 0, F.col("_lag"))).alias("mean_lag_seconds"),
    )


def late_arrivals(spark: SparkSession, tables: str, days: int = 3) -> DataFrame:
    """Messages that arrived more than ``days`` after publication."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp")).withColumn("_lag", lag_seconds())
    return rows.where(F.col("_lag") > days * 86_400).select(
        "partition", "offset", "id", "published", "timestamp", (F.col("_lag") / 86_400.0).alias("lag_days")
    )


def source_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: volume, distinct ids and authors, publication span and categories covered."""
    rows = parsed(spark, tables).withColumn("_cat", normalize_category_col("category"))
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("author").alias("distinct_authors"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
        F.array_sort(F.collect_set("_cat")).alias("categories"),
    )


def source_freshness(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Per source, when it last delivered and last published, and hours since its last arrival."""
    at = F.lit(as_of).cast("timestamp")
    rows = parsed(spark, tables, ("partition", "offset", "timestamp")).where(F.col("key").isNotNull())
    out = rows.groupBy("key").agg(
        F.max("timestamp").alias("last_arrival"),
        F.max(F.when(F.col("published") <= at, F.col("published"))).alias("last_published"),
    )
    hours = (F.unix_micros(at) - F.unix_micros("last_arrival")) / 3_600_000_000.0
    return out.withColumn("hours_since_arrival", hours)


def message_tags(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message and distinct lower-cased tag, with the broker timestamp."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp"))
    tags = F.array_distinct(F.transform(parse_tags_col("tags"), F.lower))
    return rows.select("partition", "offset", "timestamp", F.explode(tags).alias("tag"))


def top_tags_by_day(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` tags carried by the most messages on each UTC arrival day."""
    counts = message_tags(spark, tables).groupBy(F.to_date("timestamp").alias("day"), "tag").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return top_n(counts, ["day"], [F.desc("messages"), F.asc("tag")], n).select("day", "tag", "messages", "rank")


def author_activity(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The ``n`` authors with the most distinct valid articles in each normalised category."""
    valid, _ = ingest.split_valid(parsed(spark, tables), require_uuid=True)
    rows = valid.where(F.col("author").isNotNull()).select(
        normalize_category_col("category").alias("category_norm"), "author", F.lower("id").alias("id")
    )
    counts = rows.groupBy("category_norm", "author").agg(F.count_distinct("id").alias("articles"))
    return top_n(counts, ["category_norm"], [F.desc("articles"), F.asc("author")], n).select(
        "category_norm", "author", "articles", "rank"
    )


def approx_distinct_ids_daily(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival day, the exact message count and a HyperLogLog++ estimate of distinct ids."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp"))
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def approx_lag_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per source, the median and tail arrival lag from a mergeable quantile sketch."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp")).withColumn("_lag", lag_seconds())
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy)
    out = rows.where(F.col("_lag") >= 0).groupBy("key").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("key", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_tags(
    spark: SparkSession, tables: str, share: float = 0.0095, candidates: int = 200, tracked: int = 50_000
) -> DataFrame:
    """Heavy-hitter tags in one pass with a bounded frequent-items sketch.

    Returns the tags whose estimated count is at least ``share`` of all tag occurrences. The
    sketch keeps at most ``tracked`` items per task, whatever the number of distinct tags.
    """
    tags = message_tags(spark, tables)
    sketch = F.call_function("approx_top_k", F.col("tag"), F.lit(candidates), F.lit(tracked))
    top = tags.agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_m"))
    items = top.select("_m", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= F.col("_m") * share).select(
        F.col("_t.item").alias("tag"), F.col("_t.count").cast("bigint").alias("est_count")
    )


def approx_distinct_authors_by_source(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per source, the exact message count and an estimate of distinct authors."""
    return parsed(spark, tables).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("author", rsd).alias("approx_authors")
    )


def category_share_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per source and normalised category, messages and their share of the source's messages,
    to spot sources that file their articles under the wrong sections."""
    rows = parsed(spark, tables).withColumn("category_norm", normalize_category_col("category"))
    counts = rows.groupBy("key", "category_norm").agg(F.count(F.lit(1)).alias("messages"))
    # After the aggregation a source has at most nine rows, so this window is small.
    total = F.sum("messages").over(Window.partitionBy("key"))
    return counts.withColumn("share", (F.col("messages") / total).cast("double"))


def rejection_trend_daily(spark: SparkSession, tables: str, require_uuid: bool = True) -> DataFrame:
    """Rejected messages per UTC arrival day and failing check, to see when a producer began
    sending bad rows."""
    rows = parsed(spark, tables, ("partition", "offset", "timestamp"))
    checked = ingest.validate_articles(rows, require_uuid).where(F.size("errors") > 0)
    exploded = checked.select(F.to_date("timestamp").alias("day"), F.explode("errors").alias("field"))
    return exploded.groupBy("day", "field").agg(F.count(F.lit(1)).alias("rejected"))


def source_duplicate_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per source, its messages and how many of them repeat an earlier one byte for byte.

    Of ``n`` equal messages ``n - 1`` are repeats; empty values never are. Values are compared by SHA-256, so
    long ones are not shuffled."""
    values = messages(spark, tables).select("key", F.sha2("value", 256).alias("value"), (F.octet_length("value") > 0).alias("filled"))
    same = values.groupBy("key", "value", "filled").agg(F.count(F.lit(1)).alias("n"))
    repeats = F.sum(F.when(F.col("filled"), F.col("n") - 1).otherwise(0))
    rates = same.groupBy(F.col("key").cast("string").alias("key")).agg(F.sum("n").alias("messages"), repeats.alias("repeats"))
    return rates.withColumn("repeat_share", F.col("repeats") / F.col("messages"))


def hot_coverage_gap(spark: SparkSession, tables: str, as_of: dt.datetime = REPORT_DATE, days: int = 7) -> DataFrame:
    """Messages that belong in the hot table at ``as_of`` although it has never held their article."""
    due = lifecycle.hot_filter(parsed(spark, tables, ("partition", "offset", "timestamp")), as_of, days)
    valid, _ = ingest.split_valid(due, require_uuid=True)
    written = read_table(spark, tables, "hot_articles").select(F.lower("id").alias("id"))
    missing = valid.withColumn("id", F.lower("id")).join(written, "id", "left_anti")
    return missing.select("partition", "offset", "id", "key", "published", "timestamp")


def syndication_flow(spark: SparkSession, tables: str) -> DataFrame:
    """How many texts each source took over from the one that had them first, and how long it took on average.

    A source delivers a description when it first sends it; ties for the first go to the smaller name. Texts are
    compared by SHA-256."""
    rows = parsed(spark, tables, ("timestamp",)).where(F.col("key").isNotNull() & (trim_ws(F.col("description")) != ""))
    delivered = rows.groupBy(F.sha2("description", 256).alias("text"), "key").agg(F.min("timestamp").alias("at"))
    first = delivered.groupBy("text").agg(F.min(F.struct("at", "key")).alias("first"), F.count(F.lit(1)).alias("sources")).where("sources > 1")
    taken = delivered.join(first, "text").where("key != first.key")
    lag = F.unix_micros("at") - F.unix_micros("first.at")
    flows = taken.groupBy(F.col("first.key").alias("origin"), F.col("key").alias("follower")).agg(F.count(F.lit(1)).alias("texts"), F.sum(lag).alias("lag"))
    return flows.select("origin", "follower", "texts", (F.col("lag") / F.col("texts") / 1_000_000).alias("mean_lag_seconds"))
