"""The archive as a table of the session's catalog, addressed by its name.

The table has the archive's directory levels, publication day and category, as partition columns behind
its own. They are filled in on every write, so callers only deal with article columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from article_lake.sources.sinks import CATEGORY_DIR, DAY, MissingTable, by_day, days_spread, partitioned_layout


def create_catalog_archive(articles: DataFrame, name: str, path: str | None = None) -> None:
    """Create the catalog table ``name`` from ``articles``, stored at ``path`` or else in the warehouse.

    It is an error if there is such a table."""
    rows = by_day(partitioned_layout(articles))
    writer = rows.write.format("parquet").partitionBy(DAY, CATEGORY_DIR)
    with days_spread(articles.sparkSession):
        (writer.option("path", path) if path else writer).saveAsTable(name)


def require_catalog_table(spark: SparkSession, name: str) -> None:
    """Refuse to go on when the catalog has no table ``name``."""
    if not spark.catalog.tableExists(name):
        raise MissingTable(f"table not found in the catalog: {name}")


def append_to_catalog(articles: DataFrame, name: str) -> None:
    """Append ``articles`` to the catalog table ``name``, whose columns are found by name in any order.

    ``articles`` needs all columns of the table; others are left out. A write that fails raises its error
    and adds nothing.
    """
    spark = articles.sparkSession
    require_catalog_table(spark, name)
    rows = partitioned_layout(articles).select(*(f"`{c}`" for c in spark.table(name).columns))
    with days_spread(spark):
        by_day(rows).write.insertInto(name)


def read_catalog_archive(spark: SparkSession, name: str) -> DataFrame:
    """The articles of the catalog table ``name``."""
    require_catalog_table(spark, name)
    return spark.table(name).drop(DAY, CATEGORY_DIR)
