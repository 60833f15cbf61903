"""Dense numbering of rows in a total order, without moving a whole group into one task.

A window without ``partitionBy`` (or partitioned by a key that holds a third of the rows) sends
every row of the group to one task. Here a range-partitioned sort spreads even one huge group
over many tasks; a small table of per-task counts then turns each row's position inside its
task into its position inside its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_lake.session import checkpoint_root

#: ``monotonically_increasing_id`` keeps the task number in the bits above this one.
_TASK_SHIFT = 33


def dense_index(
    rows: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "index",
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``group`` in ``order``.

    ``order`` must be a total order within each group. The sorted rows are checkpointed to the
    session's checkpoint folder so that both passes see the same task layout, also after an
    executor is lost.
    """
    keys = [F.col(g) for g in group]
    sorted_rows = rows.orderBy(*keys, *order).select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    if checkpoint:
        checkpoint_root(rows.sparkSession)
        sorted_rows = sorted_rows.checkpoint(eager=True)
    local = F.col("_pos") - F.shiftleft(F.col("_task").cast("bigint"), _TASK_SHIFT)
    sorted_rows = sorted_rows.withColumn("_pos", local)
    stats = sorted_rows.groupBy("_task", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per task and group, so it grows with the groups: Spark chooses the join by its size.
    # Group keys match null-safely, so a null group is a group like any other.
    stats = stats.select("_task", *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_first", "_offset")
    cond = sorted_rows["_task"] == stats["_task"]
    for i, g in enumerate(group):
        cond = cond & sorted_rows[g].eqNullSafe(stats[f"_g{i}"])
    joined = sorted_rows.join(stats, cond, "left").drop(stats["_task"])
    joined = joined.drop(*[f"_g{i}" for i in range(len(group))])
    index = F.col("_offset") + F.col("_pos") - F.col("_first")
    return joined.withColumn(name, index).drop("_task", "_pos", "_first", "_offset")
