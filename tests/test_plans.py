"""Physical plans: pruning, top-k, shuffle-free scoring, and no Python evaluation."""

from __future__ import annotations

import datetime as dt
import importlib
import inspect

import pytest

from article_lake.operators import serving
from article_lake.plans import enrich, hot, ingest_jobs

UTC = dt.timezone.utc
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_prunes_day_directories(spark, tables):
    path = ingest_jobs.new_archive(spark)
    ingest_jobs.batch_ingest(spark, tables, path)
    rows = serving.published_range(ingest_jobs.read_ingested(spark, path),
                                   dt.datetime(2024, 1, 10, tzinfo=UTC), dt.datetime(2024, 1, 11, tzinfo=UTC))
    p = plan(rows.select("id"))
    assert "PartitionFilters: [isnotnull(published_day" in p
    assert "PushedFilters: [IsNotNull(published)" in p


def test_front_page_is_a_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(hot.recent_articles(spark, tables))


def test_per_group_top_k_trims_before_the_shuffle(spark, tables):
    p = plan(hot.category_feed(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_lexicon_scoring_needs_no_shuffle(spark, tables):
    for df in (enrich.score_sentiment(spark, tables), enrich.assign_topics(spark, tables)):
        p = plan(df)
        assert "Exchange" not in p and "Join" not in p


@pytest.mark.parametrize("module", ["messages", "archive", "hot", "enrich"])
def test_no_python_evaluation(spark, tables, module):
    mod = importlib.import_module(f"article_lake.plans.{module}")
    for name, fn in inspect.getmembers(mod, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        if fn.__module__ != mod.__name__ or [p.name for p in params[:2]] != ["spark", "tables"]:
            continue
        if any(p.default is inspect.Parameter.empty for p in params[2:]):
            continue
        if "out" in inspect.signature(fn).parameters:
            continue
        p = plan(fn(spark, tables))
        assert not any(node in p for node in PYTHON_NODES), name
