"""Counts of a batch, for logging and the storage-metrics table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.policy import utc


def batch_counts(rows: DataFrame, hot: Column, by: Sequence[str] = ()) -> DataFrame:
    """All rows and hot rows, per ``by`` group, in one pass."""
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("total"), F.count_if(hot).alias("hot"))


def storage_metrics(total: int, hot: int, archived: int, as_of: dt.datetime, elapsed_ms: float, spark) -> DataFrame:
    """The one-row metrics record of a write."""
    from article_lake.schemas import STORAGE_METRICS

    return spark.createDataFrame(
        [(int(total), int(hot), int(archived), utc(as_of), float(max(elapsed_ms, 0.0)))], STORAGE_METRICS
    )
