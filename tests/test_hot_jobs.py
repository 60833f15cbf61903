"""Jobs that build hot tables, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from article_lake.plans import archive, maintenance, messages, streams
from tests.test_reports import REQUIRED, UUID, norm_cat, tag_list

UTC = dt.timezone.utc
COLS = ("key", "id", "title", "description", "author", "url", "published", "category", "language", "tags",
        "processing_timestamp")


def desc_key(values):
    """Sort key for 'greatest first, nulls last' over a tuple of values."""
    return tuple((v is not None, v) for v in values)


def python_rows(df):
    cols = [F.unix_micros(c).alias(c) if c in ("published", "processing_timestamp") else F.col(c) for c in df.columns]
    return [r.asDict() for r in df.select(*cols).collect()]


def test_rebuild_hot_from_archive(spark, tables, scratch):
    as_of = dt.datetime(2024, 1, 1, tzinfo=UTC)
    cutoff = int((as_of - dt.timedelta(days=7)).timestamp() * 1e6)
    rows = python_rows(archive.archive(spark, tables))
    best = {}
    for r in rows:
        if any(r[f] is None for f in REQUIRED) or not UUID.fullmatch(r["id"]) or r["published"] < cutoff:
            continue
        order = desc_key([r["processing_timestamp"]] + [r[c] for c in COLS if c != "processing_timestamp"])
        k = r["id"].lower()
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    want = {k: (r["title"], r["published"], tuple(tag_list(r["tags"]))) for k, (_, r) in best.items()}
    got_df = archive.rebuild_hot_from_archive(spark, tables, as_of, out=scratch)
    got = {r["id"]: (r["title"], r["published"], tuple(r["tags"])) for r in python_rows(got_df)}
    assert got == want


def test_stream_hot_upsert(spark, tables):
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    cutoff = int((as_of - dt.timedelta(days=7)).timestamp() * 1e6)
    parsed = messages.parsed(spark, tables, ("partition", "offset", "timestamp"))
    rows = python_rows(parsed)
    best = {}
    for r in rows:
        if any(r[f] is None for f in REQUIRED) or not UUID.fullmatch(r["id"]) or r["published"] < cutoff:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        k = r["id"].lower()
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    want = {k: (r["title"], r["published"], r["category"], tuple(tag_list(r["tags"]))) for k, (_, r) in best.items()}
    got = {r["id"]: (r["title"], r["published"], r["category"], tuple(r["tags"]))
           for r in python_rows(streams.stream_hot_upsert(spark, tables, as_of))}
    assert got == want


def test_daily_reprocess_rows(spark, tables, scratch):
    as_of = dt.datetime(2023, 12, 15, tzinfo=UTC)
    lo, hi = int((as_of - dt.timedelta(days=1)).timestamp() * 1e6), int(as_of.timestamp() * 1e6)
    best = {}
    for r in python_rows(archive.archive(spark, tables)):
        if any(r[f] is None for f in REQUIRED) or not lo <= r["published"] < hi:
            continue
        order = desc_key([r["processing_timestamp"]] + [r[c] for c in COLS if c != "processing_timestamp"])
        if r["id"] not in best or order > best[r["id"]][0]:
            best[r["id"]] = (order, r)
    want = {k: (r["title"], norm_cat(r["category"]), tuple(tag_list(r["tags"]))) for k, (_, r) in best.items()}
    got = {r["id"]: (r["title"], r["category"], tuple(r["tags"]))
           for r in maintenance.daily_reprocess(spark, tables, as_of, out=scratch).collect()}
    assert got == want
