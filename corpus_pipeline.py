"""From stored documents to packed training sequences, in stages that each work on what is left.

``STAGES`` names the steps. Each takes ``(spark, docs, sf_dir)`` and returns documents again, the last one
their tokens with the places in sequences. ``run`` stores the rows between stages in the shared folder of
``spark.checkpoint.dir``. Empty tables pass through, and extra columns stay until the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.llm import lines, packing, quality, secrets, simhash
from article_lake.llm.tokens import default_path
from article_lake.session import run_folder

SEQUENCE_TOKENS = 1024
END_ID = 2


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, brought up to date with ``text``."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; those without text are too short."""
    return quality.filter_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten documents or more share only where they come first, so that a text with many
    copies survives once. A copy may end up empty."""
    return _with_length(lines.shorten_texts(docs, keep_first=True))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, keep the row with the smallest id, or any one of several; rows without an id come last.

    Ids may be null or repeated, so rows are told apart by a key of their own, stored with them."""
    folder = run_folder(spark, "keyed_documents")
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")
    docs.select(F.monotonically_increasing_id().alias("key"), row).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = simhash.near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key"))["key"]
    kept = groups.join(ids, groups["doc_id"] == ids["key"]).groupBy("component_id").agg(first.alias("key")).select("key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder."""
    return _with_length(secrets.mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``."""
    pieces = packing.cut_documents(docs, default_path("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
