"""Reports over the topic, checked against plain-Python computations on the parsed rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from article_lake.plans import messages as plans

AS_OF_US = 1706745600 * 1_000_000  # 2024-02-01 00:00:00 UTC
DAY_US = 86_400 * 1_000_000
VOCAB = {"politics", "sports", "technology", "business", "entertainment", "health", "science", "general", "other"}
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
REQUIRED = ("id", "title", "description", "url", "published", "language")


def norm_cat(c):
    clean = c.strip().lower() if c is not None else ""
    return "general" if clean == "" else clean if clean in VOCAB else "other"


def tag_list(tags):
    import json

    if tags is None:
        return []
    try:
        items = json.loads(tags)
        if not isinstance(items, list) or not all(isinstance(i, str) for i in items):
            raise ValueError
    except ValueError:
        items = tags.split(",")
    return [i.strip() for i in items if i is not None and i.strip() != ""]


def errors(r):
    out = [f for f in REQUIRED if r[f] is None]
    if r["id"] is not None and not UUID.fullmatch(r["id"]):
        out.append("id_format")
    return out


@pytest.fixture(scope="module")
def rows(spark, tables):
    df = plans.parsed(spark, tables, ("partition", "offset", "timestamp")).select(
        "partition", "offset", "key", "id", "title", "description", "author", "url",
        F.unix_micros("published").alias("published"), "category", "language", "tags",
        F.unix_micros("timestamp").alias("ts"), F.to_date("timestamp").alias("day"),
    )
    return [r.asDict() for r in df.collect()]


def test_category_hot_counts(spark, tables, rows):
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r["category"]][0] += 1
        if r["published"] is not None and r["published"] >= AS_OF_US - 7 * DAY_US:
            want[r["category"]][1] += 1
    got = {r["category"]: [r["total"], r["hot"]] for r in plans.category_hot_counts(spark, tables).collect()}
    assert got == dict(want)


def test_ingest_lag_and_late_arrivals(spark, tables, rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["key"]].append(r)
    got = {r["key"]: r for r in plans.ingest_lag_by_source(spark, tables).collect()}
    assert set(got) == set(by_key)
    for key, rs in by_key.items():
        lags = [(r["ts"] - r["published"]) / 1e6 for r in rs if r["published"] is not None]
        g = got[key]
        assert g["messages"] == len(rs) and g["with_published"] == len(lags)
        assert g["future_count"] == sum(1 for x in lags if x < 0)
        assert g["late_count"] == sum(1 for x in lags if x > 86_400)
        pos = [x for x in lags if x >= 0]
        assert (g["mean_lag_seconds"] is None and not pos) or abs(g["mean_lag_seconds"] - sum(pos) / len(pos)) < 1e-6
    late = {(r["partition"], r["offset"]) for r in rows
            if r["published"] is not None and r["ts"] - r["published"] > 3 * DAY_US}
    assert {(r["partition"], r["offset"]) for r in plans.late_arrivals(spark, tables).collect()} == late


def test_source_activity_and_freshness(spark, tables, rows):
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["key"]].append(r)
    got = {r["key"]: r for r in plans.source_activity(spark, tables).select(
        "key", "messages", "distinct_ids", "distinct_authors", F.unix_micros("first_published").alias("fp"),
        F.unix_micros("last_published").alias("lp"), "categories").collect()}
    for key, rs in by_key.items():
        g = got[key]
        pubs = [r["published"] for r in rs if r["published"] is not None]
        assert g["messages"] == len(rs)
        assert g["distinct_ids"] == len({r["id"] for r in rs if r["id"] is not None})
        assert g["distinct_authors"] == len({r["author"] for r in rs if r["author"] is not None})
        assert (g["fp"], g["lp"]) == ((min(pubs), max(pubs)) if pubs else (None, None))
        assert g["categories"] == sorted({norm_cat(r["category"]) for r in rs})
    fresh = {r["key"]: r for r in plans.source_freshness(spark, tables).select(
        "key", F.unix_micros("last_arrival").alias("la"), F.unix_micros("last_published").alias("lp"),
        "hours_since_arrival").collect()}
    assert set(fresh) == {k for k in by_key if k is not None}
    for key, g in fresh.items():
        rs = by_key[key]
        la = max(r["ts"] for r in rs)
        lp = [r["published"] for r in rs if r["published"] is not None and r["published"] <= AS_OF_US]
        assert g["la"] == la and g["lp"] == (max(lp) if lp else None)
        assert abs(g["hours_since_arrival"] - (AS_OF_US - la) / 3.6e9) < 1e-9


def test_top_tags_by_day(spark, tables, rows):
    counts = defaultdict(Counter)
    for r in rows:
        for t in {t.lower() for t in tag_list(r["tags"])}:
            counts[r["day"]][t] += 1
    want = set()
    for day, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(day, tag, n, i + 1) for i, (tag, n) in enumerate(ranked)}
    got = {(r["day"], r["tag"], r["messages"], r["rank"]) for r in plans.top_tags_by_day(spark, tables).collect()}
    assert got == want


def test_author_activity(spark, tables, rows):
    arts = defaultdict(set)
    for r in rows:
        if not errors(r) and r["author"] is not None:
            arts[(norm_cat(r["category"]), r["author"])].add(r["id"].lower())
    per_cat = defaultdict(list)
    for (cat, author), ids in arts.items():
        per_cat[cat].append((author, len(ids)))
    want = set()
    for cat, items in per_cat.items():
        ranked = sorted(items, key=lambda kv: (-kv[1], kv[0]))[:5]
        want |= {(cat, a, n, i + 1) for i, (a, n) in enumerate(ranked)}
    got = {(r["category_norm"], r["author"], r["articles"], r["rank"]) for r in plans.author_activity(spark, tables).collect()}
    assert got == want


def test_rejections_coverage_and_languages(spark, tables, rows):
    want = Counter()
    for r in rows:
        e = errors(r)
        want.update(e)
        if e:
            want["any"] += 1
    got = {r["field"]: r["rejected"] for r in plans.rejection_summary(spark, tables).collect()}
    assert got == dict(want)
    fields = ("id", "title", "description", "author", "url", "published", "category", "language", "tags")
    cov = {r["field"]: r["non_null"] for r in plans.payload_field_coverage(spark, tables).collect()}
    for f in fields:
        assert cov[f] == sum(1 for r in rows if r[f] is not None)
    mix = Counter((r["day"], r["language"]) for r in rows)
    assert {(r["day"], r["language"]): r["messages"] for r in plans.language_mix(spark, tables).collect()} == dict(mix)


def test_sketch_bounds_for_authors(spark, tables, rows):
    exact = defaultdict(set)
    for r in rows:
        if r["author"] is not None:
            exact[r["key"]].add(r["author"])
    for r in plans.approx_distinct_authors_by_source(spark, tables).collect():
        n = len(exact[r["key"]])
        assert abs(r["approx_authors"] - n) <= 0.05 * n


def test_category_share_by_source(spark, tables, rows):
    counts = Counter((r["key"], norm_cat(r["category"])) for r in rows)
    totals = Counter(r["key"] for r in rows)
    got = {(r["key"], r["category_norm"]): (r["messages"], r["share"])
           for r in plans.category_share_by_source(spark, tables).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / totals[k[0]]) < 1e-12


def test_rejection_trend_daily(spark, tables, rows):
    want = Counter()
    for r in rows:
        for e in errors(r):
            want[(r["day"], e)] += 1
    got = {(r["day"], r["field"]): r["rejected"] for r in plans.rejection_trend_daily(spark, tables).collect()}
    assert got == dict(want)
