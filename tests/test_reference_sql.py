"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from article_lake.plans.sql import reference_sql
from tests.helpers import diff, duckdb_rows, spark_rows

PLAN_MODULES = ("messages", "archive", "hot", "enrich", "maintenance", "ingest_jobs", "discovery")

SQL = reference_sql()


def job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"article_lake.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, odd_tables, name, scale):
    import os

    folder = odd_tables if scale == "odd" else os.path.join(data_root, scale)
    df = job(name)(spark, folder)
    expected = duckdb_rows(SQL[name], folder, df.columns)
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
