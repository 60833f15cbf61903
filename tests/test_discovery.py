"""Stories, near-duplicates, learned labels and sketches, against exact or brute-force answers."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F
from article_lake.plans import hot, messages


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_is_one_story(spark):
    from article_lake.operators import graph

    # Made-up chain: article i shares a title with one neighbour and a description with the other.
    n = 1000
    ids = [f"a{i:04d}" for i in range(n)]
    random.Random(7).shuffle(ids)
    rows = [(ids[i], f"t{(i + 1) // 2}", f"d{i // 2}") for i in range(n)]
    df = spark.createDataFrame(rows, "id string, title string, description string")
    labels = graph.connected_components(graph.star_edges(df, [F.col("description"), F.col("title")]))
    assert {r["label"] for r in labels.collect()} == {"a0000"} and labels.count() == n


def test_components_of_nothing_and_of_loops(spark):
    from article_lake.operators import graph

    edges = spark.createDataFrame([(1, 1)], "a long, b long")
    assert graph.connected_components(edges).collect() == []
    assert graph.connected_components(edges.where("false")).collect() == []


def test_sketches_within_bounds(spark, tables):
    parsed = messages.parsed(spark, tables, ("partition", "offset", "timestamp"))
    exact = {r["day"]: r["n"] for r in parsed.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("id").alias("n")).collect()}
    for r in messages.approx_distinct_ids_daily(spark, tables).collect():
        assert abs(r["approx_ids"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    tags = messages.message_tags(spark, tables)
    m = tags.count()
    true = {r["tag"]: r["count"] for r in tags.groupBy("tag").count().collect()}
    got = {r["tag"]: r["est_count"] for r in messages.approx_top_tags(spark, tables).collect()}
    assert {t for t, c in true.items() if c >= 0.01 * m} <= set(got)
    assert all(true[t] >= 0.009 * m and abs(got[t] - true[t]) <= 0.001 * m for t in got)
    lags = messages.parsed(spark, tables, ("partition", "offset", "timestamp")).withColumn("lag", messages.lag_seconds())
    per_key = {}
    for r in lags.where("lag >= 0").select("key", "lag").collect():
        per_key.setdefault(r["key"], []).append(r["lag"])
    for r in messages.approx_lag_quantiles(spark, tables).collect():
        values = sorted(per_key[r["key"]])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(values, 1) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
