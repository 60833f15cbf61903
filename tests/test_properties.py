"""Property tests on generated rows: each example is a whole small table, run through Spark."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from article_lake.functions import encode_article_json
from article_lake.operators import ingest, lifecycle
from article_lake.schemas import PAYLOAD

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(lambda d: d.replace(tzinfo=UTC)),
)
article = st.tuples(text, text, text, text, text, times, text, text, text, times)
tables = st.lists(article, min_size=0, max_size=25)


@SETTINGS
@given(rows=tables)
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, PAYLOAD)
    encoded = df.select(F.lit(None).cast("binary").alias("key"), encode_article_json().cast("binary").alias("value"),
                        F.monotonically_increasing_id().alias("offset"), F.lit(0).alias("partition"))
    back = ingest.parse_messages(encoded).drop("partition", "offset", "key")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@SETTINGS
@given(rows=tables, days=st.integers(min_value=-400, max_value=400))
def test_tiers_partition_and_hot_filter_agree(spark, rows, days):
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(days=days)
    df = spark.createDataFrame(rows, PAYLOAD)
    tiered = lifecycle.assign_tier(df, as_of)
    assert tiered.count() == df.count()
    assert tiered.where(F.col("tier").isNull()).count() == 0
    assert tiered.where("tier = 'hot'").count() == lifecycle.hot_filter(df, as_of).count()


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 1000)), max_size=40))
def test_latest_and_versions_laws(spark, rows):
    df = spark.createDataFrame(rows, "id int, pt int, seq int")
    order = lifecycle.newest_first("pt", "seq")
    latest = lifecycle.latest_by_key(df, "id", order)
    assert latest.count() == df.select("id").distinct().count()
    again = lifecycle.latest_by_key(latest, "id", order)
    assert again.exceptAll(latest).count() == 0 and latest.exceptAll(again).count() == 0
    kept = lifecycle.keep_versions(df, "id", order, 3)
    expected = sum(min(3, n) for n in [r[1] for r in df.groupBy("id").count().collect()])
    assert kept.count() == expected


@SETTINGS
@given(rows=tables)
def test_valid_plus_rejected_is_input(spark, rows):
    df = spark.createDataFrame(rows, PAYLOAD)
    for require_uuid in (False, True):
        valid, rejected = ingest.split_valid(df, require_uuid)
        assert valid.count() + rejected.count() == df.count()
        assert rejected.where(F.size("errors") == 0).count() == 0
