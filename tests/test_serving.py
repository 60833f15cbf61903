"""The hot table, its views and lookups."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from article_lake.operators import ingest, lifecycle, serving
from article_lake.operators.ordering import dense_index
from article_lake.plans import hot


def test_current_is_idempotent(spark, tables):
    cur = hot.current(spark, tables)
    again = lifecycle.current_hot(cur)
    assert cur.exceptAll(again).count() == 0 and again.count() == cur.count()


def test_dense_index_equals_row_number(spark, tables):
    log = hot.hot_log(spark, tables)
    order = [F.desc("published"), F.asc("write_seq")]
    got = dense_index(log, order, group=("category",), name="i").select("write_seq", "i")
    w = Window.partitionBy("category").orderBy(*order)
    want = log.select("write_seq", (F.row_number().over(w) - 1).alias("i"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_recent_articles_is_top_of_view(spark, tables):
    view = {r["position"]: r["id"] for r in hot.recent_view(spark, tables).where("position <= 10").collect()}
    top = {r["position"]: r["id"] for r in hot.recent_articles(spark, tables).collect()}
    assert view == top and sorted(top) == list(range(1, 11))
    plan = hot.recent_articles(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_lookup_by_id(spark, tables):
    cur = hot.current(spark, tables)
    some = [r["id"] for r in cur.orderBy("id").limit(5).collect()]
    got = hot.get_articles_by_id(spark, tables, some + some[:1] + ["unknown"])
    assert sorted(r["id"] for r in got.collect()) == sorted(some)
    ids = spark.createDataFrame([(i,) for i in some], "id string")
    assert hot.get_articles_by_id(spark, tables, ids).count() == len(some)
    assert hot.get_articles_by_id(spark, tables, some, category="no-such").count() == 0


def test_encode_then_parse_round_trips(spark, tables):
    encoded = hot.encode_json(spark, tables)
    msgs = encoded.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                          F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "id")
    parsed = ingest.parse_payload(ingest.decode_kv(msgs, keep=("id",)).withColumnRenamed("id", "_id"))
    cur = hot.current(spark, tables)
    joined = parsed.join(cur.select(F.col("id").alias("_id"), F.col("title").alias("t0"), F.col("published").alias("p0"),
                                    F.to_json("tags").alias("g0"), F.col("description").alias("d0")), "_id")
    bad = joined.where(
        ~F.col("title").eqNullSafe(F.col("t0")) | ~F.col("published").eqNullSafe(F.col("p0"))
        | ~F.col("tags").eqNullSafe(F.col("g0")) | ~F.col("description").eqNullSafe(F.col("d0"))
    )
    assert bad.count() == 0
    sample = encoded.first()["value"]
    assert ": " not in sample and list(json.loads(sample))[0] == "id"


def test_keyword_lookup_counts_whole_words(spark):
    # Made-up articles.
    df = spark.createDataFrame([("a", "Ter ter", "terra ter."), ("b", None, "none"), ("c", "TER", None)],
                               "id string, title string, description string")
    got = {r["id"]: r["hits"] for r in serving.articles_by_keyword(df, "ter").collect()}
    assert got == {"a": 3, "c": 1}
