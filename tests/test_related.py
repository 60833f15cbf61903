"""Related articles, emerging terms, syndication and coverage, by brute force or worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from article_lake import settings
from article_lake.operators import enrichment
from article_lake.plans import messages, streams
from article_lake.policy import Enrichment, Retention
from article_lake.schemas import MESSAGE

import pyarrow as pa
import pytest


def plain_related(texts, k):
    """``{id: [(similarity, related id)]}`` from all pairs."""
    terms = {i: Counter(w for w in t.split() if len(w) >= 4) for i, t in texts.items()}
    df = Counter(w for c in terms.values() for w in c)
    weights = {i: {w: n * math.log((len(texts) + 1) / (df[w] + 1)) for w, n in c.items()} for i, c in terms.items()}
    length = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in weights.items()}
    out = {}
    for i, v in weights.items():
        close = [(sum(x * weights[j].get(w, 0) for w, x in v.items()) / (length[i] * length[j]), j) for j in texts if j != i and length[i] and length[j]]
        out[i] = sorted((-round(s, 9), j) for s, j in close if s > 1e-12)[:k]
    return out


def test_emerging_terms(spark):
    start, end = dt.datetime(2024, 1, 25), dt.datetime(2024, 2, 1)
    rows = [(start, "flood flood rain")] * 3 + [(end - dt.timedelta(seconds=1), "rain")] + [(start - dt.timedelta(seconds=1), "rain")] * 4 + [(end, "later"), (None, "never")]
    articles = spark.createDataFrame([(p, None, t) for p, t in rows], "published timestamp, title string, description string")
    got = [tuple(r) for r in enrichment.emerging_terms(articles, start, end).collect()]
    assert got == [(1, "flood", 3, 0, round(2 * 3 * math.log(3 / 1.5), 6))]
    assert enrichment.emerging_terms(articles.where(F.col("published") >= F.lit(start)), start, end).count() == 0


def topic(spark, folder, rows):
    """A stored topic of made-up messages: source, seconds after the start, and fields."""
    start = dt.datetime(2024, 1, 31)
    data = [
        (key and key.encode(), value if isinstance(value, bytes | None) else json.dumps(value).encode(), "t", 0, n, start + dt.timedelta(seconds=at), 0)
        for n, (key, at, value) in enumerate(rows)
    ]
    spark.createDataFrame(data, MESSAGE).write.parquet(os.path.join(folder, "news_messages.parquet"))


def test_syndication_flow(spark, scratch):
    everywhere = [(f"s{i:03}", 50 + i, {"description": "seen everywhere"}) for i in range(100)]
    topic(spark, scratch, [
        ("b", 5, {"description": "one"}), ("a", 5, {"description": "one"}), ("b", 1, {"description": "two"}), ("a", 4, {"description": "two"}),
        ("a", 9, {"description": "two"}), ("b", 0, {"description": "three"}), ("a", 2, {"description": "three"}), ("c", 3, {"description": "Three"}),
        ("a", 0, {"description": " \n"}), ("b", 0, {"description": " \n"}), (None, 0, {"description": "one"}), ("c", 0, b"broken"), *everywhere,
    ])
    got = {tuple(r) for r in messages.syndication_flow(spark, scratch).collect()}
    assert got == {("a", "b", 1, 0.0), ("b", "a", 2, 2.5)} | {("s000", f"s{i:03}", 1, float(i)) for i in range(1, 100)}


def test_repeated_messages_per_source(spark, scratch):
    topic(spark, scratch, [("a", 0, b"x"), ("a", 1, b"x"), ("a", 2, b"x"), ("a", 3, b"X"), ("b", 0, b"x"), (None, 0, b"y"), (None, 0, b"y"), ("c", 0, b""), ("c", 0, b""), ("c", 0, None), ("c", 0, None)])
    got = {tuple(r) for r in messages.source_duplicate_rate(spark, scratch).collect()}
    assert got == {("a", 4, 2, 0.5), ("b", 1, 0, 0.0), (None, 2, 1, 0.5), ("c", 4, 0, 0.0)}


def test_messages_missing_from_the_hot_table(spark, scratch):
    full = {"title": "t", "description": "d", "url": "u", "language": "en", "published": "2024-01-30T00:00:00"}
    ids = [f"{n}bcdefab-0000-4000-8000-00000000000a" for n in "1234"]
    topic(spark, scratch, [
        ("a", 0, full | {"id": ids[0]}), ("a", 1, full | {"id": ids[1].upper()}), ("a", 2, full | {"id": ids[1]}), ("a", 3, full | {"id": "bad"}),
        ("a", 4, full | {"id": ids[2], "published": "2024-01-24"}), ("a", 5, full | {"id": ids[3], "url": None}),
    ])
    spark.createDataFrame([(ids[0].upper(),)], "id string").write.parquet(os.path.join(scratch, "hot_articles.parquet"))
    got = [(r["offset"], r["id"]) for r in messages.hot_coverage_gap(spark, scratch).orderBy("offset").collect()]
    assert got == [(1, ids[1]), (2, ids[1])]


def test_settings():
    assert settings.retention({}) == Retention() and settings.enrichment({"kafka": {"x": 1}}) == Enrichment()
    assert settings.retention({"retention": {"hot_data_days": 3, "analytical_data_days": 90}}) == Retention(hot_days=3, cold_days=90)
    assert settings.enrichment({"enrichment": {"topics": False}}) == Enrichment(topics=False)
    for section, wrong in (("retention", {"hot_days": 1}), ("retention", {"hot_data_days": "7"}), ("enrichment", {"topic": True}), ("enrichment", {"topics": "no"})):
        with pytest.raises(ValueError):
            (settings.retention if section == "retention" else settings.enrichment)({section: wrong})


def test_live_job_follows_its_settings(spark, tables):
    columns = {"entities": [], "sentiment": None, "topics": [], "keywords": []}
    whole = {r["id"]: r for r in streams.live_job_from_settings(spark, tables).drop("published").collect()}
    plain = {r["id"]: r for r in streams.stream_hot_upsert(spark, tables).drop("published").collect()}
    assert whole.keys() == plain.keys() and all(whole[i]["title"] == plain[i]["title"] for i in plain)
    assert any(r["topics"] for r in whole.values()) and any(r["keywords"] for r in whole.values())
    one_off = {"retention": {"hot_data_days": 2}, "enrichment": {"topics": False, "sentiment": False}}
    few = {r["id"]: r for r in streams.live_job_from_settings(spark, tables, one_off).drop("published").collect()}
    assert 0 < len(few) < len(whole)
    for i, row in few.items():
        for name, empty in columns.items():
            assert row[name] == (empty if name in ("topics", "sentiment") else whole[i][name])
    off = streams.live_job_from_settings(spark, tables, {"enrichment": {"enabled": False}}).drop("published").collect()
    assert len(off) == len(whole) and all(r["readability_score"] is None and all(r[n] == e for n, e in columns.items()) for r in off)
