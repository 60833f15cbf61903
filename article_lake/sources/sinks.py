"""Writers for the archive, the last-batch snapshot, the hot table's log and exports.

Every writer is idempotent for its batch label: writing the same batch again replaces its own
rows instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from article_lake.operators.ordering import dense_index
from article_lake.schemas import HOT_ARRIVAL
from article_lake.sources.tables import path_exists

#: Directory levels of the archive, below one folder for each batch. The category level holds the category as stored, except that empty
#: text, which a directory cannot tell from null, has its own name, and that long text is cut to fit a
#: file name. The ``category`` column itself stays in the files unchanged.
DAY, CATEGORY_DIR, BATCH = "published_day", "category_dir", "ingest_batch"


#: Directory of the empty category, longest directory text, and the batch label of compacted rows.
EMPTY_CATEGORY, CATEGORY_CHARS, COMPACTED = "(empty)", 50, "compacted"


#: The outermost day folders. Times in milliseconds that are read as seconds give days beyond the year 9999, nearly
#: every one with a day of its own. All days further out share these folders.
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


#: Lookups by id skip the parts of a file whose Bloom filter does not know the id.
LOOKUP_BY_ID = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


class MissingTable(RuntimeError):
    """The target table does not exist."""


def partitioned_layout(articles: DataFrame) -> DataFrame:
    """Add the directory columns that place a row by publication day and category. Days outside the years 1 to 9999
    go to the outermost day folder."""
    day = F.to_date("published")
    first, last = (F.lit(d).cast("date") for d in (FIRST_DAY, LAST_DAY))
    folder = F.when(day > last, last).when(day < first, first).otherwise(day)
    category = F.when(F.col("category") == "", F.lit(EMPTY_CATEGORY)).otherwise(F.left("category", F.lit(CATEGORY_CHARS)))
    return articles.withColumn(DAY, folder).withColumn(CATEGORY_DIR, category)


def by_day(laid_out: DataFrame) -> DataFrame:
    """Deal rows to tasks by publication day, a day with very many rows to several.

    When the write is committed, a day from a single task moves into place as one folder. With its categories in
    different tasks, each would move by itself, one after the other.
    """
    return laid_out.hint("rebalance", DAY)


@contextmanager
def days_spread(spark: SparkSession) -> Iterator[None]:
    """While rows dealt by :func:`by_day` are written, keep small shuffle partitions apart.

    Every folder takes time, however few rows it gets. Spark would join partitions by their size, and one task would
    get thousands of days with few rows.
    """
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def create_archive(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty archive table at ``path`` if there is none."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        partitioned_layout(empty).withColumn(BATCH, F.lit("init")).write.partitionBy(BATCH, DAY, CATEGORY_DIR).parquet(path)


def require_table(spark: SparkSession, path: str) -> None:
    """Refuse to go on when the target table is missing."""
    if not path_exists(spark, path):
        raise MissingTable(f"table not found: {path}")


def archive_append(articles: DataFrame, path: str, batch: str, rows_per_file: int | None = None) -> None:
    """Append one batch to the archive, placed by publication day and category.

    Each batch has a folder of its own, so a repeated batch overwrites only its own rows.
    """
    writer = by_day(partitioned_layout(articles)).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    with days_spread(articles.sparkSession):
        writer.partitionBy(DAY, CATEGORY_DIR).parquet(f"{path}/{BATCH}={batch}")


def read_archive(spark: SparkSession, path: str, schema: T.StructType, keep_dirs: bool = False) -> DataFrame:
    """The archive's rows with ``published_day``, or with the directory columns as written if ``keep_dirs``.

    The explicit schema keeps every directory value as written. Only the outermost day folders hold several days:
    there the day comes from the row, while filters on the day still skip all other folders.
    """
    full = T.StructType(
        schema.fields
        + [T.StructField(BATCH, T.StringType()), T.StructField(DAY, T.DateType()), T.StructField(CATEGORY_DIR, T.StringType())]
    )
    rows = spark.read.schema(full).parquet(path)
    if keep_dirs:
        return rows
    rows = rows.drop(CATEGORY_DIR, BATCH)
    outermost = F.col(DAY).isin(*(F.lit(d).cast("date") for d in (FIRST_DAY, LAST_DAY)))
    return rows.where(F.col(DAY).isNull() | ~outermost).unionAll(rows.where(outermost).withColumn(DAY, F.to_date("published")))


def write_compacted(articles: DataFrame, path: str, rows_per_file: int) -> None:
    """Write ``articles`` by day and category with as few files as ``rows_per_file`` allows.

    Each row gets its position inside its directory from a skew-safe dense index; position
    ``div rows_per_file`` names its file, and files of one day with the same name share a shuffle bucket.
    So every directory of ``n`` rows gets exactly ``ceil(n / rows_per_file)`` files, and no bucket has
    more than one file's worth of a directory. All rows get one batch label, so the live job can go
    on appending to the result.
    """
    laid_out = partitioned_layout(articles).withColumn(BATCH, F.lit(COMPACTED))
    order = [F.xxhash64(*articles.columns)]
    indexed = dense_index(laid_out, order, group=(DAY, CATEGORY_DIR), name="_index")
    indexed = indexed.withColumn("_file", F.floor(F.col("_index") / rows_per_file))
    (
        indexed.repartition(DAY, "_file")
        .drop("_index", "_file")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .options(**LOOKUP_BY_ID)
        .partitionBy(BATCH, DAY, CATEGORY_DIR)
        .parquet(path)
    )


def snapshot_overwrite(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the dataset at ``path`` with ``batch``."""
    batch.write.format(fmt).mode("overwrite").save(path)


def append_batch(rows: DataFrame, path: str, batch: str, fmt: str = "parquet") -> None:
    """Write ``rows`` as the folder of one batch under ``path``, replacing an earlier attempt."""
    (
        rows.withColumn("batch", F.lit(batch))
        .write.format(fmt)
        .options(**(LOOKUP_BY_ID if "id" in rows.columns else {}))
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .save(path)
    )


def export_files(rows: DataFrame, path: str, fmt: str = "parquet", compression: str = "snappy") -> str:
    """Write ``rows`` as files of ``fmt``; returns the format used.

    Avro needs the ``spark-avro`` package; without it the rows are written as Parquet.
    """
    try:
        rows.write.format(fmt).mode("overwrite").option("compression", compression).save(path)
        return fmt
    except Exception as err:
        if fmt == "parquet" or "avro" not in str(err).lower():
            raise
    rows.write.format("parquet").mode("overwrite").option("compression", compression).save(path)
    return "parquet"


def hot_upsert(rows: DataFrame, path: str, batch: str) -> None:
    """Write hot rows to the hot table's log under their batch label.

    The log is append-only and read through :func:`hot_scan`, which keeps the newest row per
    id, so a write to an existing id replaces it. Rows with a null id never enter. A repeated
    batch replaces its own rows.
    """
    append_batch(rows.where(F.col("id").isNotNull()), path, batch)


def hot_scan(spark: SparkSession, path: str, order: list | None = None, schema: T.StructType = HOT_ARRIVAL) -> DataFrame:
    """The hot table as it stands: per id, the newest row of the log; empty before the first write.

    Newest is the latest arrival (broker time, then partition, then offset) unless ``order``
    says otherwise. ``schema`` may name further columns that some rows carry.
    """
    from article_lake.operators.lifecycle import latest_by_key

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).drop("batch")
    order = order or [F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return latest_by_key(rows, "id", order)


def insert_articles(articles: DataFrame, path: str, batch: str) -> None:
    """Insert articles into the hot table under newly generated version-4 UUIDs, in one bulk job.

    Repeated articles stay separate rows. They arrive now and have no message position. The ids are
    random, so every later use reads them back; a retry under the same label replaces its rows.
    """
    from article_lake.operators.ingest import with_new_ids

    place = {"timestamp": F.current_timestamp(), "partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")}
    hot_upsert(with_new_ids(articles).withColumns(place), path, batch)
