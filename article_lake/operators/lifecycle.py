"""Age and version rules: the hot window, tiers, the newest write per key and version trimming."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_lake.functions import is_uuid, trim_ws
from article_lake.policy import Retention, utc


def cutoff(as_of: dt.datetime, days: int) -> Column:
    """``as_of - days`` as a timestamp literal; a day is 24 hours."""
    return F.lit(utc(as_of) - dt.timedelta(days=days)).cast("timestamp")


def is_hot(as_of: dt.datetime, days: int = 7, published: str = "published") -> Column:
    """Published at or after the cutoff. Future times pass; null fails (gives null)."""
    return F.col(published) >= cutoff(as_of, days)


def hot_filter(articles: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rows destined for the hot table: ``published >= as_of - days``."""
    return articles.where(is_hot(as_of, days))


def tier(as_of: dt.datetime, policy: Retention = Retention(), published: str = "published") -> Column:
    """``hot``, ``warm``, ``cold`` or ``expired`` by age, ``unknown`` without a date.

    Each boundary belongs to the newer tier.
    """
    p = F.col(published)
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p >= cutoff(as_of, policy.hot_days), F.lit("hot"))
        .when(p >= cutoff(as_of, policy.warm_days), F.lit("warm"))
        .when(p >= cutoff(as_of, policy.cold_days), F.lit("cold"))
        .otherwise(F.lit("expired"))
    )


def assign_tier(articles: DataFrame, as_of: dt.datetime, policy: Retention = Retention()) -> DataFrame:
    """Add ``tier``. The tiers partition the input."""
    return articles.withColumn("tier", tier(as_of, policy))


def newest_first(*columns: str) -> list[Column]:
    """Descending order on ``columns``, nulls last."""
    return [F.col(c).desc_nulls_last() for c in columns]


def rank_versions(rows: DataFrame, key: str | Column, order: Sequence[Column], name: str = "version") -> DataFrame:
    """Number the rows of each key from 1 in ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(w))


def latest_by_key(rows: DataFrame, key: str | Column, order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``: the last write wins, whole rows, nulls included."""
    return rank_versions(rows, key, order, "_version").where("_version = 1").drop("_version")


def keep_versions(rows: DataFrame, key: str | Column, order: Sequence[Column], n: int = 3) -> DataFrame:
    """The ``n`` first rows of each key in ``order``, numbered by ``version``.

    The filter on the row number lets Spark trim each key to ``n`` rows before the shuffle.
    """
    return rank_versions(rows, key, order, "version").where(F.col("version") <= n)


#: The hot table's order of writes: newest processing time, then the later log entry.
HOT_ORDER = ("processing_timestamp", "write_seq")


def current_hot(hot_log: DataFrame) -> DataFrame:
    """The hot table as it stands: the newest write of every id in the write log."""
    return latest_by_key(hot_log, "id", newest_first(*HOT_ORDER))


def hot_versions(hot_log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest writes of every id, ``version`` 1 being the newest."""
    return keep_versions(hot_log, "id", newest_first(*HOT_ORDER), n)


def newest_then_greatest(columns: Sequence[str], first: str = "processing_timestamp") -> list[Column]:
    """``first`` descending, then every other column descending in table order, nulls last.

    This gives a total order, so picking one row per key is deterministic.
    """
    return newest_first(first) + newest_first(*[c for c in columns if c != first])


def article_history(hot_log: DataFrame) -> DataFrame:
    """The write log as versions with a validity period, from ``valid_from`` up to but without ``valid_to``.

    A write without a time is the oldest, and valid since ever; the newest version has no end. Of writes of an
    id at the same time only the last one counts. Neighbouring writes with equal content are one version, which
    has the ``write_seq`` of the first of them.
    """
    content = [c for c in hot_log.columns if c not in ("write_seq", "processing_timestamp")]
    last = Window.partitionBy("id", "processing_timestamp").orderBy(F.desc("write_seq"))
    writes = hot_log.withColumn("_n", F.row_number().over(last)).where("_n = 1")
    in_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("processing_timestamp"))
    same = F.struct(*content).eqNullSafe(F.lag(F.struct(*content)).over(in_time))
    versions = writes.withColumn("_same", same).where("NOT _same")
    ends = versions.withColumn("valid_to", F.lead("processing_timestamp").over(in_time))
    return ends.select("write_seq", F.col("processing_timestamp").alias("valid_from"), "valid_to", *content)


def as_of_time(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The versions of :func:`article_history` that were valid at ``time``."""
    at = F.lit(utc(time)).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def hot_at(hot_log: DataFrame, time: dt.datetime, days: int = 7) -> DataFrame:
    """The hot table as it was just before ``time``, without articles that had left the hot window by then.
    Writes without a time are the oldest."""
    written = hot_log.where(F.col("processing_timestamp").isNull() | (F.col("processing_timestamp") < cutoff(time, 0)))
    return current_hot(written).where(F.col("published").isNull() | is_hot(time, days))


def changes(before: DataFrame, after: DataFrame, content: Sequence[str]) -> DataFrame:
    """How to get from one state of a table to another: ``op`` (insert, update or delete) for each ``id`` that
    differs, the columns that an update ``changed``, and the new ``content``. Nulls are equal."""
    old, new = F.col("_old"), F.col("_new")
    both = before.select("id", F.struct(*content).alias("_old")).join(after.select("id", F.struct(*content).alias("_new")), "id", "full")
    differing = F.array_compact(F.array(*(F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in content)))
    op = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(F.size(differing) > 0, "update")
    changed = F.when(old.isNotNull() & new.isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    return both.select("id", op.alias("op"), changed.alias("changed"), "_new.*").where("op IS NOT NULL")


#: Where an article came from, the most trusted first.
ORIGINS = ("hot", "archive", "legacy")


def consolidate(stores: dict[str, DataFrame]) -> DataFrame:
    """One row per article from several stores in the same layout, named as in ``ORIGINS``.

    Ids are compared trimmed and in lower case; rows whose id is then no UUID are dropped. Each id keeps the row
    with the newest processing time, then that of the most trusted store, then the greatest in its columns.
    """
    found = None
    for trust, origin in enumerate(ORIGINS):
        rows = stores[origin].withColumns({"origin": F.lit(origin), "_trust": F.lit(trust)})
        found = rows if found is None else found.unionByName(rows)
    found = found.withColumn("id", F.lower(trim_ws(F.col("id")))).where(is_uuid("id"))
    columns = ("key", "title", "description", "author", "url", "published", "category", "language", "tags")
    order = [*newest_first("processing_timestamp"), F.asc("_trust"), *newest_first(*columns, "content")]
    return latest_by_key(found, "id", order).drop("_trust")
