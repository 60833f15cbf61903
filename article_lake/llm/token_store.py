"""Token ids of a document table as grammar-compressed files, read back whole or in ranges.

A store is a Parquet folder with one row per block of up to about a million ids. Blocks follow each
other in ascending ``doc_id`` order: by ``shard`` (one per writing task), then ``block``. Each holds its
documents' ids and the grammar of ``grammar.compress``, so a reader expands only what it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_lake.llm.grammar import Decoder, Grammar, compress
from article_lake.llm.tokens import word_tokenizer

#: A block is closed once it holds this many ids; a document is never split.
BLOCK_IDS = 1_000_000

_PARTS = ("left", "right", "lengths", "sequence")
_BLOCK = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
     ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("base", pa.int64())]
    + [(name, pa.binary()) for name in _PARTS]
)
_BLOCK_SQL = (
    "shard int, block int, before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, base long, "
    + ", ".join(f"{name} binary" for name in _PARTS)
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of every row with the tokenizer file and write the store to the new folder ``path``.

    ``end_id`` follows each document's ids. A null or empty text is that id alone; rows that share a
    ``doc_id`` stay separate documents, and those without one come first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        end = np.array([end_id], "<u4").tobytes()
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            g = compress(ids)
            row = [shard, block, before, len(ids), list(doc_ids), [len(p) // 4 for p in parts], g.base]
            row += [getattr(g, name).astype("<u4").tobytes() for name in _PARTS]
            return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, _BLOCK)], schema=_BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), word_tokenizer(tokenizer).encode(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    block, before, held = block + 1, before + held, 0
                    doc_ids.clear()
                    parts.clear()
        if parts:
            yield close()

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, _BLOCK_SQL)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def block_grammar(row: dict) -> Grammar:
    """The grammar in one row of a store."""
    return Grammar(row["base"], *(np.frombuffer(row[name], "<u4") for name in _PARTS))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Decoder(block_grammar(row)).ids(0, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["before"] + row["shard_start"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    stored = spark.read.schema(_BLOCK_SQL).parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # One row per writing task, so the running total and the broadcast stay small.
    starts = totals.selectExpr("shard", "sum(n) OVER (ORDER BY shard) - n AS shard_start")
    return stored.join(F.broadcast(starts), "shard").mapInArrow(documents, "doc_id long, start long, ids binary")
