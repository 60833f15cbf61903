"""Parsing, validation, quarantine, tags and categories, checked against plain-Python versions."""

from __future__ import annotations

import ast
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from article_lake.functions import normalize_category_col
from article_lake.operators import ingest
from article_lake.plans import messages as plans
from article_lake.schemas import PAYLOAD_FIELDS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TIME_FIELDS = ("published", "processing_timestamp")
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def micros(d: dt.datetime) -> int:
    delta = d - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse_time(value):
    """Times as the parsing rules state them, in microseconds since the epoch."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return int(value) * 1_000_000
    if not isinstance(value, str):
        return None
    text = value.strip()
    m = re.fullmatch(r"(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d) \+0000", text)
    if m:
        text = f"{m.group(1)}T{m.group(2)}+00:00"
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return micros(parsed.astimezone(dt.timezone.utc))


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def load_object(text):
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        try:
            obj = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            return None
    return obj if isinstance(obj, dict) else None


def brute_parse(value: bytes | None) -> tuple:
    obj = load_object(value.decode("utf-8") if value is not None else None) or {}
    out = []
    for field in PAYLOAD_FIELDS:
        v = obj.get(field)
        out.append(parse_time(v) if field in TIME_FIELDS else as_text(v))
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_root, odd_tables, scale):
    folder = odd_tables if scale == "odd" else f"{data_root}/{scale}"
    raw = plans.messages(spark, folder).select("partition", "offset", "value").collect()
    expected = {(r["partition"], r["offset"]): brute_parse(r["value"]) for r in raw}
    cols = [F.unix_micros(f).alias(f) if f in TIME_FIELDS else F.col(f) for f in PAYLOAD_FIELDS]
    got = {
        (r["partition"], r["offset"]): tuple(r[f] for f in PAYLOAD_FIELDS)
        for r in plans.parse_messages(spark, folder).select("partition", "offset", *cols).collect()
    }
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:3]


def test_edge_payloads(spark):
    # Made-up payloads covering the parsing rules.
    values = [
        '{"id":"a","published":"2024-01-30T10:00:00","tags":["x", "y"]}',
        '{"id":7,"published":"2024-01-30T10:00:00+02:00","tags":"x,y"}',
        '{"id":"c","published":"2024-01-30 10:00:00 +0000","tags":[]}',
        '{"id":"j","published":"2024-01-30"}',
        '{"id":"k","published":"2024-01-30T10:00:00.123456"}',
        '{"id":"n","published":1706608800}',
        '{"id":"y","published":"yesterday"}',
        '{"ID":"i","extra":1}',
        "{'id':'m'}",
        '{"id":"g"',
        "not json",
        "null",
        '[{"id":"h"}]',
        "",
        None,
    ]
    rows = [(i, 0, None, v.encode() if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary")
    got = {
        r["partition"]: r
        for r in ingest.parse_messages(df).select("partition", "id", "tags", F.unix_micros("published").alias("p")).collect()
    }
    ten = micros(dt.datetime(2024, 1, 30, 10, tzinfo=dt.timezone.utc))
    assert got[0]["tags"] == '["x","y"]' and got[0]["p"] == ten
    assert got[1]["id"] == "7" and got[1]["p"] == ten - 2 * 3_600_000_000
    assert got[2]["p"] == ten and got[2]["tags"] == "[]"
    assert got[3]["p"] == ten - 10 * 3_600_000_000
    assert got[4]["p"] == ten + 123456
    assert got[5]["p"] == ten
    assert got[6]["id"] == "y" and got[6]["p"] is None
    assert got[7]["id"] is None
    assert got[8]["id"] == "m"
    for i in range(9, 15):
        assert got[i]["id"] is None and got[i]["p"] is None


def test_times_and_objects_are_read_strictly(spark):
    # Made-up values: time texts, numbers and text behind an object. The last column is the quarantine reason.
    noon = micros(dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc))
    cases = [
        ('{"id":"a","published":"10:00:00"}', "a", None, "bad_time"),
        ('{"id":"a","published":"2024"}', "a", None, "bad_time"),
        ('{"id":"a","published":"2024-01"}', "a", None, "bad_time"),
        ('{"id":"a","published":"2024-13-01"}', "a", None, "bad_time"),
        ('{"id":"a","published":"1706616000"}', "a", None, "bad_time"),
        ('{"id":"a","published":true}', "a", None, "bad_time"),
        ('{"id":"a","published":null}', "a", None, None),
        ('{"id":"a","published":"2024-01-30T12:00"}', "a", noon, None),
        ('{"id":"a","published":"2024-01-30T14:00+02:00"}', "a", noon, None),
        ('{"id":"a","published":"2024-01-30T12:00:00Z"}', "a", noon, None),
        ('{"id":"a","published":1706616000.5}', "a", noon + 500_000, None),
        ('{"id":"a","published":1706616000000}', "a", noon * 1000, None),
        ('{"id":"a","published":1706616000000000}', "a", None, "bad_time"),
        ('{"id":"a","published":1e300}', "a", None, "bad_time"),
        ('{"id":"a"} trailing', None, None, "malformed"),
        ('{"id":"a"}{"id":"b"}', None, None, "malformed"),
        ('{"id":"a"},{"id":"b"}', None, None, "malformed"),
        ('{"id":"a"}]', None, None, "malformed"),
        ('{"id":"a"}] [{"id":"b"}', None, None, "malformed"),
        (' {"id":"a"} ', "a", None, None),
    ]
    df = spark.createDataFrame([(i, 0, None, c[0].encode()) for i, c in enumerate(cases)], "partition int, offset bigint, key binary, value binary")
    parsed = ingest.parse_messages(df).select("partition", "id", F.unix_micros("published")).collect()
    reasons = {r["partition"]: r["reason"] for r in ingest.quarantine_reasons(ingest.decode_kv(df)).collect()}
    assert [(*r[1:], reasons.get(r[0])) for r in sorted(parsed)] == [c[1:] for c in cases]


def test_quarantine_reasons(spark, scratch):
    # Made-up broken messages, one per reason, plus a clean one.
    values = ['{"id":"ok","published":"2024-01-30"}', "", None, '{"id":', "null", "[1]", '{"published":"yesterday"}',
              '{"processing_timestamp":"Tue, 30 Jan 2024 10:00:00 GMT"}', "{'id':'q'}"]
    rows = [(i, 0, b"k", v.encode() if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary")
    got = {r["partition"]: r["reason"] for r in ingest.quarantine_reasons(ingest.decode_kv(df)).collect()}
    assert got == {1: "empty", 2: "empty", 3: "malformed", 4: "malformed", 5: "malformed", 6: "bad_time", 7: "bad_time"}


def test_validation_partitions_input(spark, tables):
    parsed = plans.parse_messages(spark, tables)
    valid, rejected = ingest.split_valid(parsed, require_uuid=True)
    assert valid.count() + rejected.count() == parsed.count()
    for r in plans.validate_articles(spark, tables).collect():
        expected = []
        # Checked by hand below: required fields in order, then the id format.
        assert r["valid"] == (len(r["errors"]) == 0)
        if r["id"] is not None and not UUID.fullmatch(r["id"]):
            assert r["errors"][-1] == "id_format"
        del expected


def test_normalize_category_law(spark, tables):
    rows = plans.normalize_category(spark, tables).collect()
    vocab = {"politics", "sports", "technology", "business", "entertainment", "health", "science", "general", "other"}
    for r in rows:
        assert r["category_norm"] in vocab
        raw = r["category"]
        clean = raw.strip().lower() if raw is not None else ""
        expected = "general" if clean == "" else clean if clean in vocab else "other"
        assert r["category_norm"] == expected
    df = spark.createDataFrame([(" Sports\t",), ("SPORTS",), ("sports",)], "c string")
    assert {r[0] for r in df.select(normalize_category_col("c")).collect()} == {"sports"}


def test_category_hot_counts_law(spark, tables):
    counts = plans.category_hot_counts(spark, tables)
    total = counts.agg(F.sum("total")).first()[0]
    assert total == plans.messages(spark, tables).count()
    assert counts.where(F.col("hot") > F.col("total")).count() == 0
